import pytest
from tallyhouse.quality.file_audit import audit_files
from tallyhouse.sources.schemas import PAYMENTS, UPLOADS
from tests.made_up import parse_ts
from tests.support import assert_same_rows, make_df


def test_malformed_records_are_quarantined_with_location_and_reason(spark, tmp_path):
    # Synthetic CSV file with two deliberately malformed records.
    content = ",".join(PAYMENTS.columns) + '\no1,1,boleto,1,"47,35"\n\no2,,,,\r\no3,1\n'
    uploads_df = make_df(
        spark,
        UPLOADS.schema,
        [(1, "p.csv", PAYMENTS.name, parse_ts("2018-01-01"), content)],
    )
    assert_same_rows(
        audit_files(uploads_df, str(tmp_path)), [("p.csv", PAYMENTS.name, 3, 1, 1, 1)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(
            "file_name", "record_number", "record", "reason"
        ),
        [
            ("p.csv", 1, 'o1,1,boleto,1,"47,35"', "unreadable"),
            ("p.csv", 3, "o3,1", "wrong_width"),
        ],
    )
