"""Read tables by name, with their stored schemas, from a catalog, a folder or a connector."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tieout.functions.columns import quote_all
from tieout.session import run_concurrently
from tieout.sources import files

DEFAULT_SUFFIX = "_vpc"

# Spark error conditions for a missing table, schema or path.
NOT_FOUND_ERROR_CLASSES = (
    "TABLE_OR_VIEW_NOT_FOUND",
    "SCHEMA_NOT_FOUND",
    "PATH_NOT_FOUND",
)
# "Not found" messages from databases and warehouses. Connectors propagate them without a common error class.
CONNECTOR_NOT_FOUND_PATTERN = re.compile(
    r"\b(table|view|relation|object)\b.*\b(not found|does not exist|doesn't exist|cannot be found)"
    r"|not found: (table|dataset)|no such table|unknown table|invalid object name",
    re.IGNORECASE,
)


class TableNotFound(LookupError):
    """Raised when the requested table does not exist."""


@dataclass(frozen=True)
class TableSource(ABC):
    """Base class for table sources. `prefix` is the namespace or base path; `options` are passed to Spark's reader."""

    spark: SparkSession
    prefix: str = ""
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read the table with this exact name, raising `TableNotFound` if it does not exist."""
        try:
            return self._load(name)
        except Exception as error:
            if self._means_absent(error):
                raise TableNotFound(
                    f"No table {name} in {self.prefix or 'the catalog'}"
                ) from error
            raise

    def full_name(self, name: str) -> str:
        """Return the qualified name that Spark uses to resolve the table."""
        return f"{self.prefix}.{name}" if self.prefix else name

    @abstractmethod
    def _load(self, name: str) -> DataFrame: ...

    def _means_absent(self, error: Exception) -> bool:
        return (
            isinstance(error, AnalysisException)
            and error.getCondition() in NOT_FOUND_ERROR_CLASSES
        )


@dataclass(frozen=True)
class CatalogSource(TableSource):
    """Catalog tables and views named `<prefix>.<name>`. Each identifier part is quoted, so it may contain hyphens."""

    def _load(self, name: str) -> DataFrame:
        return self.spark.read.options(**self.options).table(
            ".".join(quote_all(self.full_name(name).split(".")))
        )


@dataclass(frozen=True)
class ConnectorSource(TableSource):
    """Tables named `<prefix>.<name>`, read through a Spark connector that takes the name in its `table_option`."""

    format: str = "jdbc"
    table_option: str = "dbtable"

    def _load(self, name: str) -> DataFrame:
        options = {**self.options, self.table_option: self.full_name(name)}
        return self.spark.read.format(self.format).options(**options).load()

    def _means_absent(self, error: Exception) -> bool:
        # Skip indented lines: they are stack frames, which may quote source code that matches the pattern.
        messages = (line for line in str(error).splitlines() if not line[:1].isspace())
        return super()._means_absent(error) or any(
            map(CONNECTOR_NOT_FOUND_PATTERN.search, messages)
        )


@dataclass(frozen=True)
class FolderSource(TableSource):
    """Tables stored at `<prefix>/<name>.<format>`, each as a single file or a folder of files."""

    format: str = "parquet"

    def full_name(self, name: str) -> str:
        if "/" in name:
            raise TableNotFound(
                f"{name} is a path, not the name of a table in {self.prefix}"
            )
        return files.escape_glob(f"{self.prefix.rstrip('/')}/{name}.{self.format}")

    def _load(self, name: str) -> DataFrame:
        return (
            self.spark.read.format(self.format)
            .options(**self.options)
            .load(self.full_name(name))
        )

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's folder as a file stream. It must already contain a file to infer the schema from."""
        reader = (
            self.spark.readStream.format(self.format)
            .options(**self.options)
            .schema(self.read(name).schema)
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(self.full_name(name))


@dataclass(frozen=True)
class Migration:
    """The locations of legacy tables (`source`) and their migrated copies (`target`), and the copies' name suffix."""

    source: TableSource
    target: TableSource
    suffix: str = DEFAULT_SUFFIX

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""
        return self.source.spark

    def read_pair(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Read the legacy table `name` and its migrated copy."""
        read_steps = partial(self.source.read, name), partial(
            self.target.read, name + self.suffix
        )
        source_df, target_df = run_concurrently(self.spark, read_steps)
        return source_df, target_df
