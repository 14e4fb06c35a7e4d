"""Test that MinHash signatures depend only on the text and shingle width."""

from flightlake.llm.minhash import SIGNATURE_COLUMNS, minhash
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text
from tests.made_up import create_df


def test_extreme_ids_and_all_widths_do_not_collide(spark):
    boundary_ids = [-(2**31), -1, 0, 1, 2**31 - 1]
    row_keys = [
        (key, n, width) for key in (0, 1) for n in boundary_ids for width in range(2, 9)
    ]
    rows = [(*row_key, generate_text(row_key[0], 30)) for row_key in row_keys]
    signatures_df = minhash(
        create_df(spark, "key long, place int, width int, text string", rows), "place"
    )
    assert_rows_equal(signatures_df.select("key", "place", "width"), row_keys)
    assert signatures_df.select(*SIGNATURE_COLUMNS).distinct().count() == 2 * 7
    assert (
        signatures_df.select("key", "width", *SIGNATURE_COLUMNS).distinct().count()
        == 2 * 7
    )
