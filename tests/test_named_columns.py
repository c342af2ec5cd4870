"""Check that CSV columns are resolved by header name."""

import pandas as pd
import pytest

from cardsieve.plans.ingestion import import_csv_files, ingest_transaction_csv
from cardsieve.schema import CSV_HEADER, DATA_COLUMNS, INPUT_COLUMNS
from tests import samples
from tests.support import frame, read_parquet_output

PAYMENTS = samples.make_payments(6, 3)
LAYOUTS = {
    "standard": CSV_HEADER,
    "reversed": ("note", *reversed(CSV_HEADER), "note"),
    "unlabelled": CSV_HEADER[:-1],
    "lacking": tuple(name for name in CSV_HEADER if name not in ("V7", "Amount")),
}


def export(header: tuple[str, ...]) -> list[str]:
    """Return CSV lines: the header, the sample payments, a blank line and a row with an extra field."""
    column_mapping = dict(zip(CSV_HEADER, DATA_COLUMNS))
    lines = [
        ",".join(str(payment.get(column_mapping.get(name), "text")) for name in header)
        for payment in PAYMENTS
    ]
    return [",".join(f'"{name}"' for name in header), *lines, " ", f"{lines[0]},1"]


def group_by_file(lines: pd.DataFrame) -> dict[str, pd.DataFrame]:
    stems = lines.file_name.str.extract(r"(\w+)\.csv")[0]
    return {
        name: group.sort_values("line_id").reset_index(drop=True)
        for name, group in lines.groupby(stems)
    }


@pytest.fixture
def exports(tmp_path) -> str:
    for name, header in LAYOUTS.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(export(header)), "utf-8-sig")
    return f"{tmp_path}/*.csv"


def test_import_maps_columns_by_header_name(spark, exports, out):
    import_csv_files(spark, exports, out=out)
    lines_by_file = group_by_file(frame(ingest_transaction_csv(spark, out)))
    expected = pd.DataFrame(PAYMENTS)
    assert set(lines_by_file) == {"standard", "reversed", "unlabelled"}
    for lines in lines_by_file.values():
        pd.testing.assert_frame_equal(
            lines[lines.status == "good"][list(INPUT_COLUMNS)],
            expected[list(INPUT_COLUMNS)],
        )
    assert list(lines_by_file["reversed"].is_fraud) == list(expected.is_fraud)
    assert lines_by_file["unlabelled"].is_fraud.isna().all()
    assert (
        sorted(read_parquet_output(out, "refused_lines").reason)
        == ["bad_header"] * 9 + ["wrong_field_count"] * 2
    )
