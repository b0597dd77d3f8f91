"""Read and write payout ledger files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coplay.cycles import Cycle
from coplay.operators.people.ledger import (
    MONEY_TYPE,
    PAYEE_COLUMNS,
    TRANSFER_COLUMNS,
    get_payout_columns,
)
from coplay.sources.csv_files import read_csv_header, read_csv, write_csv
from coplay.sources.storage import Folder, VersionedFolder


class LedgerFiles:
    """Versioned CSV storage for a cycle's ledger, partitioned by country.

    Each save writes a new version that is committed atomically for all countries. Earlier versions
    are retained as an audit trail of what was owed before each correction.
    """

    def __init__(self, output: Folder, cycle: Cycle) -> None:
        self._output, self._cycle = output, cycle
        self._name = f"ledger_{cycle.name.lower()}"
        self._versions = VersionedFolder(output / self._name)

    def exists(self) -> bool:
        return bool(self._versions.finished())

    def save(self, ledger_df: DataFrame) -> DataFrame:
        """Write ``ledger_df`` as the latest version and read it back."""
        version_dir = write_csv(ledger_df, self._output, self._name, split_by="country")
        return read_csv(version_dir, _build_ledger_schema(ledger_df.columns))

    def load(self) -> DataFrame:
        """Read the latest version, including ``partic_extra`` if corrections have added it."""
        version_dir = self._versions.latest()
        columns = get_payout_columns(self._cycle)
        if "partic_extra" in read_csv_header(version_dir):
            columns.insert(columns.index("value"), "partic_extra")
        return read_csv(version_dir, _build_ledger_schema(columns))


def _build_ledger_schema(columns: Sequence[str]) -> str:
    string_columns = (*PAYEE_COLUMNS, *TRANSFER_COLUMNS)
    return ", ".join(
        f"{name} {'string' if name in string_columns else MONEY_TYPE}"
        for name in columns
    )
