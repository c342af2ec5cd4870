"""Synthetic payments, CSV lines and requests for the tests. Many are intentionally malformed."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardsieve.schema import (
    PCA_COLUMNS,
    CSV_HEADER,
    DATA_COLUMNS,
    INPUT_COLUMNS,
    RECORD_KEYS,
)

INCREMENTAL_TABLES = (
    "card_txns",
    "holdout_txns",
    "csv_lines",
    "score_requests",
    "logged_scores",
)
MODEL_TABLES = ("saved_scaler", "saved_models", "model_nodes")

# Mean shifts for the PCA components of fraudulent payments, chosen so that the saved models detect them.
FRAUD_SHIFTS = {"v2": 2.0, "v5": -6.0, "v8": 2.0, "v9": 3.5, "v13": -2.5}


def write_folder(folder: Path, like: str, **tables: list[dict]) -> str:
    """Write tables using the schemas in the ``like`` folder. Model tables that are not provided are copied from it."""
    folder.mkdir(exist_ok=True)
    for name in INCREMENTAL_TABLES + MODEL_TABLES:
        table = pq.read_table(f"{like}/{name}.parquet")
        if name in tables or name in INCREMENTAL_TABLES:
            table = pa.Table.from_pylist(tables.get(name, []), table.schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_payments(
    count: int, n_frauds: int, seed: int = 0, first_id: int = 1
) -> list[dict]:
    """Generate distinct payments with no missing features. The first ``n_frauds`` are fraudulent."""
    rng = random.Random(seed)
    return [
        {
            "txn_id": first_id + i,
            "merchant_id": rng.choice([1, 1, 1, 2, 3, None, 100 + i]),
            "time_s": float(rng.randrange(7 * 86400)),
            **{
                column: round(
                    rng.gauss(FRAUD_SHIFTS.get(column, 0) * (i < n_frauds), 1.5), 3
                )
                for column in PCA_COLUMNS
            },
            "amount": round(rng.expovariate(0.02), rng.choice([-1, 2])),
            "is_fraud": int(i < n_frauds),
        }
        for i in range(count)
    ]


def make_edge_case_payments(seed: int, first_id: int) -> list[dict]:
    rows = make_payments(90, 14, seed, first_id)
    for i, row in enumerate(rows):
        row |= {"v20": 0.1, "v21": 5.0 * (i == 3), "v22": 1e6 + row["v22"]}
    fraud, legit = rows[0], rows[-1]
    variants = [
        *[legit] * 40,
        fraud,
        fraud | {"is_fraud": 0},
        fraud | {"time_s": fraud["time_s"] + 86400},
        fraud | {"v1": math.nextafter(fraud["v1"], 9)},
        *(legit | {"is_fraud": label} for label in (None, -1, 2)),
        *(
            legit | {"v2": value}
            for value in (0.0, -0.0, None, math.nan, math.inf, -math.inf)
        ),
        *(legit | {"amount": value} for value in (0.0, -0.5, -1.0, -20.0, None, 1e7)),
        *(
            legit | {"time_s": value}
            for value in (-1.0, -1.0, 0.0, 86400.0, 345600.0, None, math.nan)
        ),
        *[dict.fromkeys(legit)] * 2,
    ]
    rows += [
        row | {"txn_id": first_id + 500 - i, "merchant_id": i % 2}
        for i, row in enumerate(variants)
    ]
    random.Random(seed).shuffle(rows)
    return rows


def csv_line(payment: dict, **fields: str) -> str:
    return ",".join(fields.get(name, str(payment[name])) for name in DATA_COLUMNS)


def make_csv_table(**files: list[str | None]) -> list[dict]:
    lines = [
        (file_name, line_no, text)
        for file_name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [
        dict(zip(("line_id", "file_name", "line_no", "line_text"), (line_id, *line)))
        for line_id, line in enumerate(lines)
    ]


def make_edge_case_csv_lines() -> list[dict]:
    rows = make_payments(30, 8, seed=3)
    header = ",".join(CSV_HEADER)
    valid_line = csv_line(rows[0])
    numeric_or_null_fields = (
        "1e3",
        "+.5",
        "5.",
        ' "-2E-1"\t',
        "",
        '""',
        "NA",
        "N/A",
        "NaN",
        '"null"',
        "-0.0",
        "0",
        "1e-999",
    )
    malformed_fields = (
        "1e999",
        "Infinity",
        "1d",
        "0x1p3",
        "1 2",
        '" 1"',
        '""1""',
        '"',
        ".",
        "e5",
        "na",
        "１",
        "12 EUR",
        "1\n",
    )
    texts = [
        *map(csv_line, rows),
        *(
            csv_line(rows[1], v5=field)
            for field in numeric_or_null_fields + malformed_fields
        ),
        *(
            csv_line(rows[2], is_fraud=field)
            for field in ('"1"\r', "1.0", "1e0", "-0", "", "2", "-1", "0.5", "1\n")
        ),
        *[valid_line] * 12,
        *(
            None,
            "",
            " \t\r",
            header,
            valid_line + ",1",
            valid_line[:40],
            valid_line.replace(",", ";"),
            "," * 30,
            "7," * 5000,
        ),
    ]
    return make_csv_table(
        first=["\ufeff" + header, *texts],
        second=[header.lower(), valid_line],
        third=[None],
    )


def payload(payment: dict, **fields) -> str:
    return json.dumps(
        {key: payment[name] for key, name in zip(RECORD_KEYS, INPUT_COLUMNS)} | fields
    )


def make_request_table(payloads: list[str | None]) -> list[dict]:
    start = datetime(2025, 3, 9, 1, 30)
    return [
        {
            "request_id": i,
            "merchant_id": i % 3 or None,
            "sent_at": start + timedelta(minutes=50 * i) if i % 7 else None,
            "received_at": start + timedelta(minutes=70 * i, microseconds=i),
            "payload": text,
        }
        for i, text in enumerate(payloads)
    ]


def make_edge_case_requests() -> list[dict]:
    rows = make_payments(25, 9, seed=4)
    valid_json = payload(rows[0])
    requests = make_request_table(
        [
            *map(payload, rows),
            *(
                payload(rows[1], Amount=value)
                for value in (0, -0.5, -1, "12.5", None, True, [1], {"value": 1})
            ),
            payload(rows[2], note='say "hi": 1', previous={"Amount": -5}),
            *(
                None,
                "",
                "{}",
                "12",
                "null",
                f"[{valid_json}]",
                valid_json[:-1],
                valid_json + " x",
                valid_json + valid_json,
            ),
            *(
                valid_json.replace('"', "'"),
                valid_json.replace("Amount", "amount"),
                f" \n{valid_json}\t",
            ),
        ]
    )
    first_request = requests[0]
    retries = [
        *[first_request] * 15,
        first_request | {"payload": None},
        first_request | {"payload": payload(rows[20])},
        requests[1]
        | {
            "received_at": first_request["received_at"] - timedelta(days=1),
            "payload": "{}",
        },
        requests[2]
        | {
            "received_at": first_request["received_at"] + timedelta(days=9),
            "payload": "{}",
        },
    ]
    return requests + retries


def make_edge_case_scores(holdout: list[dict]) -> list[dict]:
    rng = random.Random(5)
    models = {
        "gbt_base": lambda label: rng.random() * (0.6 + 0.4 * label),
        "coarse": lambda label: rng.choice([0.0, -0.0, 0.5, 0.5 + label / 2]),
        "margins": lambda label: rng.gauss(40 * label, 30),
        "constant": lambda label: 0.5,
    }
    entries = [
        (row["txn_id"], name, row["is_fraud"], score_fn(row["is_fraud"] == 1))
        for name, score_fn in models.items()
        for row in rng.choices(holdout, k=150)
    ]
    known_txn_id = holdout[0]["txn_id"]
    entries += [
        (known_txn_id, "gbt_base", label, score)
        for label in (0, 1)
        for score in (1.0, None, math.nan, math.inf)
    ]
    entries += [(known_txn_id, None, 1, 0.9), (known_txn_id, "mute", 0, None)]
    entries += [(known_txn_id, "no_fraud", 0, 0.7), (-1, "only_fraud", 1, 0.2)]
    return [
        dict(zip(("txn_id", "model_name", "is_fraud", "score"), entry))
        for entry in entries
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    history = make_edge_case_payments(seed=1, first_id=1)
    leaked_rows = [row | {"txn_id": 5000 + i} for i, row in enumerate(history[:25])]
    holdout = make_edge_case_payments(seed=2, first_id=1001) + leaked_rows
    return {
        "card_txns": history,
        "holdout_txns": holdout,
        "csv_lines": make_edge_case_csv_lines(),
        "score_requests": make_edge_case_requests(),
        "logged_scores": make_edge_case_scores(holdout),
    }


def make_trainable_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables with enough regular rows added to train and evaluate a model."""
    tables = make_edge_case_tables()
    lines = [",".join(CSV_HEADER), *map(csv_line, make_payments(400, 40, seed=13))]
    regular_rows = {
        "card_txns": make_payments(1200, 100, seed=11, first_id=10_000),
        "holdout_txns": make_payments(500, 40, seed=12, first_id=20_000),
        "csv_lines": [
            line | {"line_id": 10_000 + line["line_id"]}
            for line in make_csv_table(fourth=lines)
        ],
        "score_requests": make_request_table(
            list(map(payload, make_payments(600, 48, seed=14)))
        ),
    }
    return {name: rows + regular_rows.get(name, []) for name, rows in tables.items()}
