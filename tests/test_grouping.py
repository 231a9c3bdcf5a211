"""Edge-case tests for connected components, flash grouping and sequence operators."""

import random
from datetime import timedelta
from itertools import pairwise

import pyarrow as pa

from boltgrid.operators.batching import split_ordered_batches
from boltgrid.operators.components import connected_components
from boltgrid.operators.sequences import consecutive_pairs, with_row_numbers
from boltgrid.queries import audits, audits_sql, storms, storms_sql
from tests.comparison import assert_same_rows, run_sql
from tests.rows import parse_timestamp, make_input_df, strike, write_tables


def test_connected_components_merges_chains_and_stars_across_chunks(spark):
    rng = random.Random(1)
    nodes = [{"high": i // 50 - 20, "low": i % 50} for i in range(3000)]
    rng.shuffle(nodes)
    chain = nodes[:2000]
    star = nodes[2000:2998]
    pair = nodes[2998:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), pair, pair[::-1]]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(
        pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges])
    )
    actual = connected_components(edges_df, chunk_edges=300).collect()
    groups = [[tuple(node.values()) for node in group] for group in (chain, star, pair)]
    assert sorted(actual) == sorted(
        (node, min_node)
        for group in groups
        for min_node in [min(group)]
        for node in group
    )


def test_dense_clusters_merge_only_when_a_stroke_pair_is_within_thresholds(
    spark, tmp_path
):
    """Each case has two dense, parallel diagonal lines, linked only by a stroke at the exact distance and time limits."""
    rows = []
    for case_index, (extra_distance, extra_time) in enumerate([(0, 0), (1, 0), (0, 1)]):
        start = parse_timestamp("2023-12-31T23:59:59.9") + timedelta(minutes=case_index)
        end = start + timedelta(microseconds=500_000 + extra_time)
        for step in range(200):
            x = 80_000_000 + 160 * step
            y = 20_000_000 - 120 * step
            x_offset = extra_distance if step == 77 else 3
            rows.append(strike(len(rows), x / 1e6, y / 1e6, start))
            rows.append(
                strike(
                    len(rows), (x + 30_000 + x_offset) / 1e6, (y + 40_000) / 1e6, end
                )
            )
    data_dir = write_tables(tmp_path, strikes=rows)
    flashes = storms.flash_groups(spark, data_dir).toArrow()
    assert sorted(flashes["total_rows"].to_pylist()) == [200, 200, 200, 200, 400]
    assert_same_rows(flashes, run_sql(storms_sql.FLASH_GROUPS, data_dir))


def test_flash_groups_match_brute_force_on_dense_random_data(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for _ in range(150):
        x = rng.uniform(-0.4, 0.4)
        y = rng.uniform(-0.4, 0.4)
        offset_seconds = rng.uniform(-3, 3)
        for _ in range(rng.choice([1, 2, 40])):
            timestamp = parse_timestamp("1970-01-01") + timedelta(
                seconds=rng.gauss(offset_seconds, 0.05)
            )
            rows.append(
                strike(
                    rng.randrange(2000),
                    rng.gauss(x, 0.005),
                    rng.gauss(y, 0.005),
                    timestamp,
                )
            )
    data_dir = write_tables(tmp_path, strikes=rows)
    assert_same_rows(
        storms.flash_groups(spark, data_dir), run_sql(storms_sql.FLASH_GROUPS, data_dir)
    )
    assert_same_rows(
        audits.detection_gaps(spark, data_dir),
        run_sql(audits_sql.DETECTION_GAPS, data_dir),
    )


def test_consecutive_pairs_span_all_bucket_levels(spark):
    rng = random.Random(3)
    keys = sorted(
        {
            -(2**63),
            2**63 - 1,
            *(
                rng.randrange(-(2**bits), 2**bits)
                for bits in range(63)
                for _ in range(4)
            ),
        }
    )
    pairs_df = consecutive_pairs(spark.createDataFrame(pa.table({"key": keys})), "key")
    assert sorted(pairs_df.select("before.key", "after.key").collect()) == list(
        pairwise(keys)
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(1000).selectExpr("id * 7919 % 1000 * 3 as key")
    numbered_df = with_row_numbers(df, ["key"], "number", after=40)
    assert sorted(numbered_df.collect()) == [(3 * i, 41 + i) for i in range(1000)]


def test_batches_contain_each_row_once_in_order_with_nulls_first(spark):
    load_times = [
        None,
        None,
        *(parse_timestamp("2023-01-01") + timedelta(days=i // 2) for i in range(20)),
    ]
    strikes_df = make_input_df(
        spark, "strikes", [strike(n, created_at=ts) for n, ts in enumerate(load_times)]
    )
    batches = [
        sorted(row.event_id for row in df.collect())
        for _, df in split_ordered_batches(strikes_df, "created_at", 4)
    ]
    assert len(batches) == 4
    assert [event_id for batch in batches for event_id in batch] == list(range(22))
