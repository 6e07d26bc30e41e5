"""Table reconciliation on Apache Spark: check whether two tables contain the same data.

This module exports the core checks. Diagnostic checks are in `tieout.operators`, `tieout.learning` and
`tieout.streaming`.
"""

from tieout.functions.comparable import make_comparable
from tieout.jobs.exports import Exports
from tieout.jobs.processes import resume_validation, sign_off, validate_tables
from tieout.jobs.validation import (
    Criteria,
    ValidationFailed,
    assert_valid,
    validate_pair,
)
from tieout.operators.basic import basic_check, row_counts
from tieout.operators.best_pairing import best_pairing
from tieout.operators.exact import (
    exact_diff,
    mismatch_sample,
    missing_rows,
    unexpected_rows,
)
from tieout.operators.pairing import approx_diff, keyed_diff
from tieout.operators.schema import (
    SchemaMismatch,
    SchemaRules,
    require_same_schema,
    schema_diff,
)
from tieout.operators.three_way import three_way_diff, three_way_merge
from tieout.operators.tolerance import (
    matches,
    tolerance_flags,
    violation_counts,
    violations,
)
from tieout.plans.scratch import scratch_scope
from tieout.sources.csv_export import read_csv, write_csv
from tieout.sources.tables import (
    CatalogSource,
    ConnectorSource,
    FolderSource,
    Migration,
    TableNotFound,
)

__all__ = [
    "CatalogSource",
    "ConnectorSource",
    "Criteria",
    "Exports",
    "FolderSource",
    "Migration",
    "SchemaMismatch",
    "SchemaRules",
    "TableNotFound",
    "ValidationFailed",
    "approx_diff",
    "assert_valid",
    "basic_check",
    "best_pairing",
    "exact_diff",
    "keyed_diff",
    "make_comparable",
    "matches",
    "mismatch_sample",
    "missing_rows",
    "read_csv",
    "require_same_schema",
    "resume_validation",
    "row_counts",
    "schema_diff",
    "scratch_scope",
    "sign_off",
    "three_way_diff",
    "three_way_merge",
    "tolerance_flags",
    "unexpected_rows",
    "validate_pair",
    "validate_tables",
    "violation_counts",
    "violations",
    "write_csv",
]
