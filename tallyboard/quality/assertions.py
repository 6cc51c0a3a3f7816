"""Define and evaluate data quality assertions on model columns.

Every assertion filters rows, counts them by a value and tests the counts, so any number of
assertions can be evaluated with one scan per model and one shuffle. Counts are partially aggregated
before the shuffle and there is no join, so heavily skewed values cost no more than any others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.text import sql_text
from tallyboard.operators.keys import union_by_name


@dataclass(frozen=True)
class Assertion:
    """A data quality rule for one column of a model. All conditions and values are Spark SQL expressions."""

    model: str
    column: str
    check: str
    counted: str
    """Predicate that selects the rows to count."""
    value: str
    """Expression to group the counted rows by."""
    violated: str = "true"
    """Predicate over a value's `rows` and `parent_rows` counts that marks it as a violation."""
    failures: str = "rows"
    """Number of failures that each violating value contributes."""
    parent: str | None = None
    """Optional second model, all of whose rows are counted, grouped by `parent_value`."""
    parent_value: str = "NULL"


def unique(model: str, column: str) -> Assertion:
    """Assert that non-null values are unique. Each duplicated value counts as one failure."""
    return Assertion(
        model,
        column,
        "unique",
        f"{column} IS NOT NULL",
        column,
        "rows > 1",
        failures="1",
    )


def not_null(model: str, column: str, key: str) -> Assertion:
    """Assert that the column has no nulls. Violations are reported by the model's `key`."""
    return Assertion(model, column, "not_null", f"{column} IS NULL", key)


def accepted_values(model: str, column: str, values: Sequence[str]) -> Assertion:
    """Assert that every non-null value is in `values`. Each distinct invalid value counts as one failure."""
    invalid_condition = f"{column} NOT IN ({', '.join(map(sql_text, values))})"
    return Assertion(
        model, column, "accepted_values", invalid_condition, column, failures="1"
    )


def relationship(model: str, column: str, parent: str, parent_key: str) -> Assertion:
    """Assert that every non-null value references a key in `parent`. Each orphan row counts as one failure."""
    return Assertion(
        model,
        column,
        "relationships",
        counted=f"{column} IS NOT NULL",
        value=column,
        violated="parent_rows = 0",
        parent=parent,
        parent_value=parent_key,
    )


def row_count(model: str) -> Assertion:
    """Return a pseudo-assertion that reports the model's row count as `failures`, without an extra scan."""
    return Assertion(model, "*", "row_count", "true", "NULL")


def get_referenced_models(assertions: Iterable[Assertion]) -> list[str]:
    """Return the names of the models that the assertions read."""
    return list(
        {
            name: None
            for assertion in assertions
            for name in (assertion.model, assertion.parent)
            if name
        }
    )


def _counts(
    models: Mapping[str, DataFrame], assertions: Sequence[Assertion]
) -> DataFrame:
    """Count `rows` and `parent_rows` per `value` and `assertion`, which is an index into `assertions`."""
    tags_by_model = defaultdict(list)
    for index, assertion in enumerate(assertions):
        tags_by_model[assertion.model].append(
            (assertion.counted, f"{index}, string({assertion.value}), false")
        )
        if assertion.parent:
            tags_by_model[assertion.parent].append(
                ("true", f"{index}, string({assertion.parent_value}), true")
            )

    def tag_rows(name: str) -> DataFrame:
        tag_schema = "struct<assertion: int, value: string, is_parent: boolean>"
        tag_exprs = (
            f"if({condition}, cast(struct({tag}) AS {tag_schema}), NULL)"
            for condition, tag in tags_by_model[name]
        )
        # Build the array before exploding it, so Spark can optimize away checks that a column's type rules out.
        return (
            models[name]
            .where(
                " OR ".join(f"({condition})" for condition, _ in tags_by_model[name])
            )
            .selectExpr(f"array({', '.join(tag_exprs)}) AS marks")
            .selectExpr("inline_outer(marks)")
            .where("assertion IS NOT NULL")
        )

    return (
        union_by_name(map(tag_rows, tags_by_model))
        .groupBy("assertion", "value")
        .agg(
            F.expr("count_if(NOT is_parent) AS rows"),
            F.expr("count_if(is_parent) AS parent_rows"),
        )
    )


def _build_assertion_case_sql(
    assertions: Sequence[Assertion], get_sql: Callable[[Assertion], str]
) -> str:
    """Build a CASE expression that evaluates the SQL returned by `get_sql` for each row's assertion."""
    indexes_by_expr = defaultdict(list)
    for index, assertion in enumerate(assertions):
        indexes_by_expr[get_sql(assertion)].append(str(index))
    when_clauses = (
        f"WHEN assertion IN ({', '.join(indexes)}) THEN {expr}"
        for expr, indexes in indexes_by_expr.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def _get_violating_counts(
    models: Mapping[str, DataFrame], assertions: Sequence[Assertion]
) -> DataFrame:
    return _counts(models, assertions).where(
        _build_assertion_case_sql(assertions, lambda assertion: assertion.violated)
    )


def _build_label_expressions(assertions: Sequence[Assertion]) -> list[str]:
    def build_label_expr(attribute: str, alias: str) -> str:
        literals = (sql_text(getattr(assertion, attribute)) for assertion in assertions)
        return f"array({', '.join(literals)})[assertion] AS {alias}"

    return [
        build_label_expr("model", "model"),
        build_label_expr("column", "column_name"),
        build_label_expr("check", "check_name"),
    ]


def find_violations(
    models: Mapping[str, DataFrame], assertions: Sequence[Assertion]
) -> DataFrame:
    """Return one row per assertion and violating `value`, with the number of `rows` that have it."""
    parent_expr = _build_assertion_case_sql(
        assertions, lambda assertion: sql_text(assertion.parent)
    )
    return _get_violating_counts(models, assertions).selectExpr(
        *_build_label_expressions(assertions),
        f"{parent_expr} AS parent_model",
        "value",
        "rows",
    )


def evaluate_assertions(
    models: Mapping[str, DataFrame], assertions: Sequence[Assertion]
) -> DataFrame:
    """Return one row per assertion, with its number of `failures` and whether it `passed`."""
    # When every counted row is a failure, only the total matters, so each task shuffles a single count.
    assertions = [
        (
            replace(assertion, value="NULL")
            if (assertion.violated, assertion.failures) == ("true", "rows")
            else assertion
        )
        for assertion in assertions
    ]
    failures_expr = _build_assertion_case_sql(
        assertions, lambda assertion: assertion.failures
    )
    failures_df = _get_violating_counts(models, assertions).selectExpr(
        "assertion", f"{failures_expr} AS failures"
    )
    assertion_indexes_df = failures_df.sparkSession.range(
        0, len(assertions), numPartitions=1
    )
    return (
        failures_df.unionByName(
            assertion_indexes_df.selectExpr("int(id) AS assertion", "0L AS failures")
        )
        .groupBy("assertion")
        .agg(F.expr("sum(failures) AS failures"))
        .selectExpr(
            *_build_label_expressions(assertions), "failures", "failures = 0 AS passed"
        )
    )
