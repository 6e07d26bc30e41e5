"""Validate a CSV extract against the table loaded from it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, lit, nullif, when
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tieout.functions.columns import col, quote_all
from tieout.functions.conversions import Conversion, iso_date
from tieout.operators.exact import COUNT_DIFF, diff_row_counts
from tieout.plans.scratch import materialize
from tieout.sources import files
from tieout.sources.csv_export import write_csv

# RFC 4180 with a header: quotes are escaped by doubling, and quoted fields may contain line breaks.
DEFAULT_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}
RAW_RECORD_COL = "malformed_record"
REJECT_REASON_COL = "reject_reason"


@dataclass(frozen=True)
class ExtractFormat:
    """An extract's declared `schema`, custom per-column `parsers`, and CSV reader `options`.

    By default, dates must use yyyy-MM-dd and other types follow Spark's cast rules. Empty strings are treated as null.
    If no field can contain a line break, disable the `multiLine` option to make files splittable across tasks.
    """

    schema: str
    parsers: Mapping[str, Conversion] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def read_raw(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all fields as strings and add `REJECT_REASON_COL`, which is null for records that match the schema."""
        names = StructType.fromDDL(self.schema).names
        string_schema = StructType(
            [StructField(name, StringType()) for name in [*names, RAW_RECORD_COL]]
        )
        reader = (
            spark.read.format("csv")
            .schema(string_schema)
            .options(**(DEFAULT_CSV_OPTIONS | dict(self.options)))
        )
        raw_df = reader.options(
            mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD_COL
        ).load(files.escape_glob(path))
        reject_reasons = [
            when(col(RAW_RECORD_COL).isNotNull(), "wrong number of fields")
        ]
        reject_reasons += [
            when((col(name) != "") & value.isNull(), f"invalid {name}")
            for name, value in self.values().items()
        ]
        return raw_df.withColumn(
            REJECT_REASON_COL, nullif(concat_ws("; ", *reject_reasons), lit(""))
        )

    def values(self) -> dict[str, Column]:
        """Return expressions that parse each raw column to its declared type, yielding null for invalid values."""
        return {
            struct_field.name: self._parse(struct_field)
            for struct_field in StructType.fromDDL(self.schema)
        }

    def _parse(self, struct_field: StructField) -> Column:
        text = col(struct_field.name)
        if struct_field.name in self.parsers:
            return self.parsers[struct_field.name](text)
        return (
            iso_date(text)
            if isinstance(struct_field.dataType, DateType)
            else text.try_cast(struct_field.dataType)
        )


def validate_extract(
    path: str,
    extract_format: ExtractFormat,
    loaded_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quarantine_path: str,
) -> DataFrame:
    """Compare the extract at `path` with `loaded_df` as multisets over `keys` and `columns`.

    Malformed records are written to `quarantine_path` with their raw values and a reject reason, and are not compared.
    Returns the keys with rows that are rejected (`n_rejected`), not loaded (`n_missing`) or extra (`n_unexpected`).
    """
    raw_df = materialize(extract_format.read_raw(loaded_df.sparkSession, path))
    is_rejected = F.col(REJECT_REASON_COL).isNotNull()
    write_csv(raw_df.filter(is_rejected), quarantine_path)

    parsed_df = raw_df.withColumns(extract_format.values())
    compare_columns = quote_all([*keys, *columns])
    diff_df = diff_row_counts(
        parsed_df.filter(~is_rejected).select(*compare_columns),
        loaded_df.select(*compare_columns),
    )
    return (
        diff_df.unionByName(
            parsed_df.filter(is_rejected).select(*quote_all(keys), REJECT_REASON_COL),
            allowMissingColumns=True,
        )
        .groupBy(*quote_all(keys))
        .agg(
            count(REJECT_REASON_COL).alias("n_rejected"),
            expr(f"sum(greatest({COUNT_DIFF}, 0)) AS n_missing"),
            expr(f"sum(greatest(-{COUNT_DIFF}, 0)) AS n_unexpected"),
        )
    )
