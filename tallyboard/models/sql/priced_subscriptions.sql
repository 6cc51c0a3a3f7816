-- uses: stg_subscriptions
SELECT s.*,
       CASE WHEN (s.status = 'active' AND NOT s.is_complimentary) IS NOT TRUE THEN 0
            -- Whole cents, with halves away from zero.
            WHEN s.billing_cycle = 'annual'
                THEN sign(p.annual_price) * ((abs(p.annual_price * 100)::BIGINT + 6) // 12) * 0.01
            ELSE p.monthly_price
       END::DECIMAL(18, 2) AS mrr_amount
FROM (SELECT DISTINCT * FROM stg_subscriptions) s LEFT JOIN plan_pricing p ON p.plan = s.plan
