SELECT DATE '2020-01-01' + days::INT AS date_day
FROM range(1 + (DATE '2030-12-31' - DATE '2020-01-01')) calendar(days)
