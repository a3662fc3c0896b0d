"""Small synthetic datasets in the storage schemas, including edge cases and corrupt files."""

from __future__ import annotations

import io
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from tallyfit.study.schemas import ITEMS, RECORD_TYPES
from tests.helpers import INF, NAN

START_TIME = datetime(2018, 9, 1, tzinfo=timezone.utc)
_ROUND_9_COLUMN_MAPPING = {"icsbfm": "admge", "age": "agea", "edulvla": "eisced"}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EDGE_CASE_VALUES = {
    "idno": [None, -5, 2**40],
    "cntry": [None, "", "at", "AT ", "ÖS", "😀", "ｚ", 'a,"b"\n'],
    "aftjbyc": [None, 0, 6, 8, -3],
    "icsbfm": [None, 9],
    "gndr": [None, 9],
    "age": [
        None,
        NAN,
        INF,
        -INF,
        1e12,
        -3.5,
        14.0,
        29.9,
        30.0,
        44.9,
        59.9,
        60.0,
        100.0,
        999.0,
    ],
    "edulvla": [None, 0, 55, 88],
    "domicil": [None, 0, 7],
    "chldhm": [None, 8],
    "bthcld": [None, 8],
    "pspwght": [None, NAN, INF, 0.0, -1.0, 40.0],
    "mnactic": [None, 0, 77, -(2**31), 2**31 - 1],
    "item01": [None, 88],
    "region_code": [None, "", "it's", "Ö1"],
    "intnum": [None],
    "interviewed_at": [
        None,
        START_TIME + timedelta(days=400),
        START_TIME.replace(year=1969),
    ],
    "remark": ["", " ", 'zwei\nZeilen, "ü"'],
}


def write_parquet(records: list[dict], schema: str, path: Path) -> None:
    """Write records to a single Parquet file."""
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def generate_interviews(n: int, seed: int, **overrides) -> list[dict]:
    """Generate valid interviews in the survey round 3 schema, with a known treatment effect."""
    rng = np.random.default_rng(seed)

    def random_code(high: int) -> int:
        return int(rng.integers(1, high + 1))

    records = []
    for _ in range(n):
        arm, child_code = random_code(2), random_code(2)
        latent_score = rng.normal(
            3.3 - 0.7 * (arm == 1) - 0.3 * (arm == child_code == 1), 1.3
        )
        interviewed_at = START_TIME + timedelta(hours=random_code(240))
        record = {
            "idno": random_code(4 * n),
            "cntry": "AT",
            "aftjbyc": int(np.clip(round(latent_score), 1, 5)),
            "icsbfm": arm,
            "gndr": random_code(2),
            "age": round(float(rng.uniform(15, 90)), 2),
            "edulvla": random_code(5),
            "domicil": random_code(5),
            "chldhm": child_code,
            "bthcld": random_code(2),
            "pspwght": float(rng.lognormal(0, 0.5)),
            "mnactic": random_code(9),
            **{item: random_code(11) - 1 for item in ITEMS},
            "region_code": f"R{random_code(12):02d}",
            "intnum": 1 if random_code(3) == 1 else random_code(60),
            "interviewed_at": interviewed_at,
            "received_at": interviewed_at
            + timedelta(hours=[1, 30, 168, 169, 900][random_code(5) - 1]),
            "remark": None,
        }
        record |= {
            name: v(record) if callable(v) else v for name, v in overrides.items()
        }
        records.append(record)
    return records


def convert_to_round_9(records: list[dict]) -> list[dict]:
    """Convert interviews to round 9's column names, integer ages and extended education scale."""
    renamed = [
        {_ROUND_9_COLUMN_MAPPING.get(name, name): v for name, v in r.items()}
        for r in records
    ]
    for index, record in enumerate(renamed):
        age = record["agea"]
        record["agea"] = int(age) if age is not None and abs(age) < 2**31 else None
        if record["eisced"] in (3, 4, 5) and index % 2:
            record["eisced"] += 3
    return renamed


def awkward_interviews(seed: int) -> list[dict]:
    """Generate interviews with skew, duplicates, edge-case values and degenerate countries.

    The data is skewed toward one country and one interviewer.
    """
    records = generate_interviews(1500, seed) + generate_interviews(
        700, seed + 1, cntry="XA"
    )
    rng = np.random.default_rng(seed)
    for name, values in _EDGE_CASE_VALUES.items():
        for value in values * 4:
            records[rng.integers(len(records))][name] = value
    country_overrides = {
        "NO_CITY": {"domicil": lambda r: max(r["domicil"], 2)},
        "NO_LAND": {"domicil": lambda r: min(r["domicil"], 3)},
        "ONE_HALF": {"icsbfm": 1, "intnum": 900},
        "CONSTANT": {"aftjbyc": 2, "intnum": 901},
        "SEPARATED": {"aftjbyc": lambda r: 1 if r["domicil"] == 1 else r["aftjbyc"]},
        "COLLINEAR": {"gndr": lambda r: r["chldhm"], "intnum": 902},
        "NO_WEIGHT": {"pspwght": 0.0, "intnum": 903},
        "NO_CHILD": {"chldhm": None, "bthcld": None},
        f"ONLY_{seed}": {},
    }
    for offset, (country, overrides) in enumerate(country_overrides.items(), 2):
        records += generate_interviews(150, seed + offset, cntry=country, **overrides)
    records += (
        generate_interviews(29, seed + 20, cntry="SMALL")
        + generate_interviews(1, seed + 21) * 300
    )
    return [records[index] for index in rng.permutation(len(records))]


def degenerate_interviews(seed: int) -> list[dict]:
    """Generate interviews with aliased terms and no rows in the first residence level or one age band."""
    return generate_interviews(
        400,
        seed,
        domicil=lambda r: 2 if r["region_code"] < "R07" else 5,
        age=lambda r: 70.0 if r["edulvla"] == 3 else min(r["age"], 44.0),
        item02=lambda r: 10 - r["item01"],
        item05=4,
    )


def to_dta_bytes(table: pd.DataFrame, version: int = 118, **options) -> bytes:
    """Serialize a pandas DataFrame to .dta bytes."""
    buffer = io.BytesIO()
    table.to_stata(
        buffer, version=version, write_index=False, time_stamp=START_TIME, **options
    )
    return buffer.getvalue()


def build_delivery_file(
    records: list[dict], version: int = 118, drop: tuple = (), **options
) -> bytes:
    """Serialize interviews to .dta bytes with variable and value labels."""
    table = pd.DataFrame(records or generate_interviews(1, 0))[: len(records)]
    table = table[[name for name in RECORD_TYPES if name in table and name not in drop]]
    sex_labels = (
        {1: "Männlich", 2: "Weiblich"} if version != 117 else {1: "Male", 2: "Female"}
    )
    labels = {
        "variable_labels": {"domicil": "Wohnortgröße"},
        "value_labels": {"gndr": sex_labels},
    }
    return to_dta_bytes(table, version, **labels, **options)


def build_delivery_row(
    file_id: int, batch_id: int, edition: int, content, survey_round: int = 3
) -> dict:
    """Build one row of the deliveries table."""
    return {
        "file_id": file_id,
        "file_name": f"b{batch_id}_e{edition}.dta",
        "survey_round": survey_round,
        "batch_id": batch_id,
        "edition": edition,
        "delivered_at": START_TIME + timedelta(days=file_id),
        "file_bytes": content,
    }


def awkward_deliveries() -> list[dict]:
    """Build deliveries covering all .dta versions, late and duplicate editions, and corrupt files."""
    first_file = build_delivery_file(generate_interviews(90, 1), 114)
    invalid_records = generate_interviews(
        40, 2, idno=lambda r: r["idno"] / 2, mnactic=3e10, cntry="at"
    )
    invalid_records[0]["aftjbyc"] = invalid_records[1]["pspwght"] = NAN
    round_9_records = convert_to_round_9(generate_interviews(120, 3))
    deliveries = [
        (1, 1, first_file),
        (1, 1, first_file),
        (2, 2, build_delivery_file(generate_interviews(70, 4), 117, byteorder=">")),
        (2, 1, build_delivery_file(generate_interviews(80, 5), 119)),
        (3, 1, build_delivery_file(generate_interviews(60, 6))),
        (3, 2, build_delivery_file(generate_interviews(60, 7))[:-20]),
        (4, 1, build_delivery_file(generate_interviews(50, 8))),
        (4, 2, build_delivery_file([])),
        (5, 1, build_delivery_file(invalid_records)),
        (6, 1, build_delivery_file(generate_interviews(30, 9), drop=("chldhm", "age"))),
        (7, 1, None),
        (8, 1, b""),
        (9, 1, b"the export did not finish"),
        (10, 1, first_file[:-3]),
        (11, 1, first_file[: len(first_file) // 2]),
        (
            12,
            1,
            build_delivery_file(round_9_records, 114, drop=("chldhm",), byteorder=">"),
            9,
        ),
    ]
    return [
        build_delivery_row(file_id, *delivery)
        for file_id, delivery in enumerate(deliveries, 1)
    ]


def _build_value_labels() -> list[dict]:
    labels_by_variable = {
        "aftjbyc": [
            (1, "gegen "),
            (2, None),
            (3, ""),
            (4, "für"),
            (5, "it's ${x}\\"),
            (8, "?"),
        ],
        "gndr": [(1, "Mann"), (2, "Frau")],
        "edulvla": [(55, "andere"), (1, "gleich"), (2, "gleich"), (88, None)],
        "eisced": [(8, "acht"), (20, "unused"), (1, "eins")],
        "mnactic": [
            (7, "Dienst"),
            (1, "Arbeit"),
            (6, "Pension"),
            (3, "ohne"),
            (77, "verweigert"),
        ],
        "item13": [(1, "no such column")],
        "GNDR": [(9, "another spelling")],
    }
    return [
        {
            "var_name": name,
            "survey_round": survey_round,
            "value_code": code,
            "value_label": label,
            "sort_order": 10 * (index // 2),
            "is_missing": code in (77, 88) or label == "?",
        }
        for survey_round in (3, 9)
        for name, labels in labels_by_variable.items()
        for index, (code, label) in enumerate(labels)
    ]


DATA_SETS = {
    "awkward": (awkward_interviews, awkward_deliveries, _build_value_labels),
    "degenerate": (
        degenerate_interviews,
        lambda: [build_delivery_row(1, 1, 1, None)],
        list,
    ),
    "empty": (lambda seed: [], list, list),
}


MIXED_LEVELS = {"arm": [0, 1, 2], "site": ["a", "b", "c"]}


def generate_mixed_rows(n: int = 900) -> pd.DataFrame:
    """Generate two factors, a numeric predictor, a weight and two outcomes, each about 2% missing."""
    rng = np.random.default_rng(7)
    arm = rng.integers(0, 3, n)
    x = rng.normal(1, 2, n)
    y = 1 + 0.5 * arm + 0.4 * x + rng.normal(0, 1 + arm, n)
    table = pd.DataFrame(
        {
            "arm": arm,
            "site": rng.choice(MIXED_LEVELS["site"], n),
            "x": x,
            "w": rng.lognormal(0, 0.7, n) - 0.2,
            "y": y,
            "hit": (y > 2).astype(int),
        }
    )
    return table.mask(rng.random(table.shape) < 0.02)
