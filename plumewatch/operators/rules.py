"""Apply a table of threshold rules to readings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    explode,
    from_json,
    inline,
    isnan,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from plumewatch.functions.conditions import co_above, co_below, is_usable
from plumewatch.operators.patterns import Pattern, flat_map_matches, stage_event
from plumewatch.sizing import task_count

MAX_INLINE_RULES = 100


def inactive_reason() -> Column:
    """Return the reason a rule can never match, or null if the rule is active."""
    return when(
        ~col("comparison").isin("<", ">").eqNullSafe(True), "switched_off"
    ).when(isnull("threshold") | isnan("threshold"), "no_threshold")


def matches_rule() -> Column:
    """Return whether a row's CO satisfies the rule joined to that row."""
    threshold = col("threshold")
    return when(col("comparison") == "<", co_below(threshold)).otherwise(
        co_above(threshold)
    )


class RuleSet:
    """The active rules of a rule table.

    Up to ``max_inline`` rules are inlined in the query plan as a literal to avoid shuffling the
    readings. A larger set stays distributed and is cross-joined in blocks using salted join keys.
    """

    def __init__(
        self, rules: DataFrame, *columns: str, max_inline: int = MAX_INLINE_RULES
    ) -> None:
        active_rules = rules.filter(inactive_reason().isNull())
        self._rules = active_rules.select(
            "rule_id", "comparison", "threshold", *columns
        )
        self._max_inline = max_inline
        rule_json = to_json(struct("*")).alias("json")
        collected_rules = self._rules.select("threshold", rule_json).take(
            max_inline + 1
        )
        self._inline = collected_rules if len(collected_rules) <= max_inline else None

    def band(self) -> Column:
        """Return a grouping key that is shared only by readings that match the same rules."""
        co = col("co")
        if self._inline is None:
            return co
        thresholds = sorted({rule.threshold for rule in self._inline})
        comparisons = (
            when(co > t, 2).when(co == t, 1).otherwise(0) for t in thresholds
        )
        return sum(comparisons, lit(0))

    def beside(self, df: DataFrame) -> DataFrame:
        """Cross join rows with the rules, adding each rule's id, condition and selected columns."""
        if self._inline is not None:
            rules_json = f"[{','.join(rule.json for rule in self._inline)}]"
            rules_array = from_json(lit(rules_json), ArrayType(self._rules.schema))
            return df.select("*", inline(rules_array))

        num_blocks = math.ceil(self._rules.count() / self._max_inline)
        num_salts = task_count(df.sparkSession)
        salted_df = _with_salt(df, "_salt", num_salts).withColumn(
            "_block", _explode_salts(num_blocks)
        )
        salted_rules = _with_salt(self._rules, "_block", num_blocks).withColumn(
            "_salt", _explode_salts(num_salts)
        )
        return salted_df.join(salted_rules, ["_block", "_salt"]).drop("_block", "_salt")


def _with_salt(df: DataFrame, salt_col: str, num_salts: int) -> DataFrame:
    return df.withColumn(salt_col, pmod(F.hash(*df.columns), lit(num_salts)))


def _explode_salts(num_salts: int) -> Column:
    return explode(sequence(lit(0), lit(num_salts - 1)))


def build_notifications(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per usable reading, matching rule and distinct channel of that rule."""
    routed_rules = rules.withColumn(
        "channels", array_distinct(array_compact("channels"))
    ).filter(array_size("channels") > 0)
    candidates = RuleSet(routed_rules, "stage_name", "channels").beside(
        readings.filter(is_usable())
    )
    pattern = Pattern(col("stage_name"), matches_rule())
    matches = pattern.match(candidates, keep=["reading_id", "rule_id", "channels"])
    return flat_map_matches(matches, col("channels"), "channel").select(
        "reading_id",
        "rule_id",
        "channel",
        "stage_name",
        stage_event()["station"].alias("station"),
        stage_event()["co"].alias("co"),
    )
