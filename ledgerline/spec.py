"""How each table is loaded: its key, disposition, cursor and type hints."""

from __future__ import annotations

from dataclasses import dataclass, field

DISPOSITIONS = ("append", "replace", "merge", "scd2", "reopen")


@dataclass(frozen=True)
class TableSpec:
    """Load settings of one source table.

    ``source`` and ``target`` name the source and stage tables; ``key`` is the
    primary key (required for merge and scd2); ``cursor`` names the column an
    incremental extraction follows (None: always the full table);
    ``columns`` are the business columns an scd2 load compares, and a reopen load (which
    closes all open versions and opens the whole snapshot) copies; ``type_hints``
    pin column types, e.g. ``{"modified": "timestamp_ntz"}``.
    """

    source: str
    target: str
    key: tuple[str, ...]
    disposition: str = "append"
    cursor: str | None = None
    columns: tuple[str, ...] = ()
    type_hints: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.disposition not in DISPOSITIONS:
            raise ValueError(f"unknown disposition {self.disposition!r}")
