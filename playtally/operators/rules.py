"""Business rules stored as data: named row-level Spark SQL expressions, organised in worksheets.

A rule becomes part of the query plan, so it is optimised and compiled like any other expression. It can also
call any SQL function, so the catalog must be as trusted as source code. Validation does not sandbox the rules.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, lit, min_by, transform

from playtally.functions.columns import ColumnLike
from playtally.sources.frames import create_empty_df

MISSING_RULE_MESSAGE = "the sheet has no rule of this name"


class RuleError(ValueError):
    """Raised when rules are missing or invalid. The message lists each of them."""

    def __init__(self, sheet: str, errors: Mapping[str, str], stage: int | None = None):
        location = f"Sheet {sheet!r}" + (f", stage {stage}" if stage else "")
        super().__init__(
            f"{location}: "
            + "; ".join(f"rule {name!r}: {reason}" for name, reason in errors.items())
        )
        self.faults = dict(errors)


@dataclass(frozen=True)
class RuleSheet:
    """The active rules of one worksheet, fixed for the duration of a run."""

    name: str
    bodies: Mapping[str, str]

    def body(self, rule: str) -> str:
        if rule not in self.bodies:
            raise RuleError(self.name, {rule: MISSING_RULE_MESSAGE})
        return self.bodies[rule]

    def columns(self, rules: Iterable[str]) -> list[Column]:
        return [F.expr(self.body(rule)).alias(rule) for rule in rules]

    def faults(self, df: DataFrame, rules: Sequence[str]) -> dict[str, str]:
        """Return an error for each rule that is missing or invalid as a row-level expression on `df`. Reads no data."""
        exprs = {rule: self.bodies[rule] for rule in rules if rule in self.bodies}
        if len(exprs) == len(rules) and _get_analysis_error(df, exprs.values()) is None:
            return {}
        errors = {
            rule: (
                _get_analysis_error(df, [exprs[rule]])
                if rule in exprs
                else MISSING_RULE_MESSAGE
            )
            for rule in rules
        }
        return {rule: error for rule, error in errors.items() if error}

    def require(
        self, df: DataFrame, rules: Sequence[str], stage: int | None = None
    ) -> None:
        if errors := self.faults(df, rules):
            raise RuleError(self.name, errors, stage)


def _get_analysis_error(df: DataFrame, exprs: Iterable[str]) -> str | None:
    """Return Spark's error from analysing `exprs` as row-level expressions, or None if they are valid.

    They are analysed in a lambda inside a filter, where Spark rejects aggregates, windows, generators and
    subqueries, and where one expression cannot reference the result of another.
    """
    try:
        with _suppress_error_logs():
            results = array(*[isnull(F.expr(expr)) for expr in exprs])
            df.filter(isnull(transform(array(lit(0)), lambda _: results)))
    except PySparkException as error:
        return next(line.strip() for line in str(error).splitlines() if line.strip())
    return None


@contextmanager
def _suppress_error_logs() -> Iterator[None]:
    """Suppress the long stack trace that PySpark logs for every analysis error, even an expected and handled one."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    was_disabled, logger.disabled = logger.disabled, True
    try:
        yield
    finally:
        logger.disabled = was_disabled


def get_active_rules(catalog: DataFrame) -> DataFrame:
    """Deduplicate rules by sheet and exact name, keeping the topmost row and counting the rows it shadows."""
    return catalog.groupBy("sheet_nm", "filter_name").agg(
        F.min("sheet_row").alias("sheet_row"),
        min_by("filter_value", "sheet_row").alias("filter_value"),
        (count("*") - 1).alias("shadowed"),
    )


def load_sheet(catalog: DataFrame, sheet: str, rules: Sequence[str]) -> RuleSheet:
    """Fetch the named rules of a sheet in one read, one row per name. A missing rule fails only when it is used."""
    requested_rules = catalog.filter(
        (col("sheet_nm") == sheet) & col("filter_name").isin(list(rules))
    )
    return RuleSheet(
        sheet,
        dict(
            get_active_rules(requested_rules)
            .select("filter_name", "filter_value")
            .collect()
        ),
    )


def apply_rules(
    df: DataFrame,
    sheet: RuleSheet,
    rules: Sequence[str],
    keep: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Select the `keep` columns and one column per rule. Rules read the input row and cannot reference each other."""
    sheet.require(create_empty_df(df.sparkSession, df.schema), rules)
    return df.select(*keep, *sheet.columns(rules))
