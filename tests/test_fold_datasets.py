"""Tests for the Parquet compression that keeps fold datasets small on disk."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import session_settings
from tickerloom.operators.features import feature_matrix
from tickerloom.sources.tables import write_table


def test_compression_defaults_to_zstd_unless_codec_is_configured(spark, tmp_path):
    def write_and_get_codec(output_dir: Path) -> str:
        write_table(spark.range(10, numPartitions=1), str(output_dir))
        return (
            pq.read_metadata(next(output_dir.glob("*.parquet")))
            .row_group(0)
            .column(0)
            .compression
        )

    assert write_and_get_codec(tmp_path / "usual") == "ZSTD"
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        assert write_and_get_codec(tmp_path / "chosen") == "GZIP"
