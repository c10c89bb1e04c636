"""What a job hands back."""

import logging
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame

log = logging.getLogger("gustline")


@dataclass(frozen=True)
class JobResult:
    """The tables that a job wrote, as read back, the figures that it reports, and rows for a closer look."""

    job: str
    tables: dict[str, DataFrame]
    facts: dict[str, object] = field(default_factory=dict)
    # These can be read only as long as the application runs.
    details: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        figures = "".join(f"; {name} {value}" for name, value in self.facts.items())
        log.info(
            "%s is done with %s%s",
            self.job,
            ", ".join(self.tables) or "no table",
            figures,
        )

    @property
    def folders(self) -> dict[str, list[str]]:
        """For each table, the folders with its current files, which any reader of their format can open."""
        parents = (
            {unquote(file).rpartition("/")[0] for file in rows.inputFiles()}
            for rows in self.tables.values()
        )
        return dict(zip(self.tables, map(sorted, parents), strict=True))

    def __getitem__(self, table: str) -> DataFrame:
        return self.tables[table]
