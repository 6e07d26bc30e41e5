"""Prebuilt checks for a wholesaler's data warehouse migration, which also serve as examples of every operator.

Each check takes a Spark session and the data directory, and returns a DataFrame. Unless stated otherwise, the legacy
table is the expected side. Checks that write files also take an `output_dir`.
Where a check can be expressed in plain SQL, `sql/<name>.sql` holds its DuckDB equivalent and the tests compare the two.
"""

from importlib.resources import files


def load_equivalent_sql(package: str = __name__) -> dict[str, str]:
    """Load the DuckDB reference queries from a package's `sql` directory, keyed by check name."""
    scripts = files(package).joinpath("sql").iterdir()
    return dict(
        sorted(
            (script.name.removesuffix(".sql"), script.read_text(encoding="utf-8"))
            for script in scripts
        )
    )
