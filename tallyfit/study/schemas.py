"""Schemas of the study's input data."""

from __future__ import annotations

from collections.abc import Iterable

ITEMS = tuple(f"item{number:02d}" for number in range(1, 13))

# Column names and storage types of delivered files, across both survey rounds.
RECORD_TYPES = {
    "idno": "bigint",
    "cntry": "string",
    "aftjbyc": "int",
    "icsbfm": "int",
    "admge": "int",
    "gndr": "int",
    "age": "double",
    "agea": "int",
    "edulvla": "int",
    "eisced": "int",
    "domicil": "int",
    "chldhm": "int",
    "bthcld": "int",
    "pspwght": "double",
    "mnactic": "int",
}
# Additional columns in the archive's interview tables.
_FIELDWORK_TYPES = {
    **dict.fromkeys(ITEMS, "int"),
    "region_code": "string",
    "intnum": "bigint",
    "interviewed_at": "timestamp",
    "received_at": "timestamp",
    "remark": "string",
}
_EXCLUDED_COLS_BY_ROUND = {
    3: {"admge", "agea", "eisced"},
    9: {"icsbfm", "age", "edulvla", "chldhm"},
}


def record_schema(columns: Iterable[str] = RECORD_TYPES) -> str:
    """Return the DDL schema for the given columns of a delivered file (all by default)."""
    return ", ".join(f"{name} {RECORD_TYPES[name]}" for name in dict.fromkeys(columns))


def interview_schema(survey_round: int) -> str:
    """Return the DDL schema of a survey round's interview table."""
    types = RECORD_TYPES | _FIELDWORK_TYPES
    round_cols = (
        name for name in types if name not in _EXCLUDED_COLS_BY_ROUND[survey_round]
    )
    return ", ".join(f"{name} {types[name]}" for name in round_cols)
