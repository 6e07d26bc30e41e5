"""Validate migrated tables against stored data quality rules, without needing access to the legacy tables."""

from pyspark.sql import DataFrame, SparkSession

from tieout.learning.rules import learn_rules, find_rule_violations, violations_per_rule
from tieout.plans.scratch import scratch_scope
from tieout.sources import files
from tieout.sources.stored_table import StoredTable


class RuleCheck:
    """A table's stored `rules` and a `quarantine` table of the rows that violated them in the latest check."""

    def __init__(self, spark: SparkSession, folder: str):
        self.rules = StoredTable(spark, files.child_path(folder, "rules"))
        self.quarantine = StoredTable(spark, files.child_path(folder, "quarantine"))

    @scratch_scope()
    def learn(self, reference_df: DataFrame) -> None:
        """Overwrite the stored rules with rules inferred from `reference_df`."""
        self.rules.replace(learn_rules(reference_df))

    @scratch_scope()
    def check(self, df: DataFrame) -> DataFrame:
        """Overwrite the quarantine with the violating rows of `df`, even if empty, and return counts per rule."""
        rules = self.rules.read()
        self.quarantine.replace(find_rule_violations(df, rules))
        return violations_per_rule(self.quarantine.read(), rules)
