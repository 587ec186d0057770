"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from martwright.layout import MEASURE_COLUMNS
from martwright.profiling import queries, sketches
from martwright.quality.inspection import Inspection
from martwright.quality.monitoring import sample_findings
from martwright.quality.queries import review_sample
from martwright.sources.tables import order_lines, staged_files
from martwright.sql_statements import build_statement
from tests.helpers import assert_same_rows, connect_duckdb, run_reference_sql


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parsed_lines(data_dir):
    result = connect_duckdb(data_dir).sql(build_statement("parsed_lines"))
    columns = result.columns
    return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_close_key_counts(estimates_df, data_dir):
    lines_by_period = defaultdict(list)
    for line in parsed_lines(data_dir):
        order_date = line["parsed_order_date"]
        lines_by_period[order_date.isoformat()[:7] if order_date else "undated"].append(
            line
        )
        lines_by_period["all"].append(line)
    rows = estimates_df.collect()
    assert {row.period: row.row_count for row in rows} == {
        p: len(v) for p, v in lines_by_period.items()
    }
    for row in rows:
        for name, column in sketches.COUNTED_IDS.items():
            exact_count = len(
                {line[column] for line in lines_by_period[row.period]} - {None}
            )
            assert row[name] == pytest.approx(exact_count, rel=0.05)


def test_approx_key_counts_are_within_tolerance(spark, data_dir):
    assert_close_key_counts(queries.approx_key_counts(spark, data_dir), data_dir)


def test_sketches_from_separate_loads_are_mergeable(spark, medium_data):
    lines_df = order_lines(spark, medium_data)
    split_filter = "row_pos < 100"
    sketch_dfs = [
        sketches.build_period_sketches(lines_df.filter(cond))
        for cond in (split_filter, f"NOT {split_filter}")
    ]
    assert_close_key_counts(
        sketches.estimate_key_counts(sketch_dfs[0].union(sketch_dfs[1])), medium_data
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for line in parsed_lines(data_dir):
        for measure in MEASURE_COLUMNS:
            if (value := line[f"parsed_{measure}"]) is not None:
                groups[line["category"], measure].append(value)
    rows = queries.approx_measure_quantiles(spark, data_dir).collect()
    expected = [
        (*g, pct, len(groups[g])) for g in groups for pct in (1, 25, 50, 75, 99)
    ]
    assert_same_rows((row[:4] for row in rows), expected)
    for category, measure, pct, n, estimate in rows:
        values = sorted(groups[category, measure])
        tolerance = 0.005 * n + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    lines = parsed_lines(data_dir)
    columns = (*queries.CODE_COLUMNS, "customer_name")
    counts = Counter(
        (c, line[c]) for line in lines for c in columns if line[c] is not None
    )
    expected = [
        (*key, n, len(lines)) for key, n in counts.items() if n * 100 >= len(lines)
    ]
    assert_same_rows(queries.approx_heavy_keys(spark, data_dir), expected)


def test_sample_is_unbiased_and_deterministic(spark, medium_data):
    findings = defaultdict(list)
    for file_name, row_pos, rule in sorted(
        run_reference_sql(connect_duckdb(medium_data), "row_findings")
    ):
        findings[rule].append((file_name, row_pos))
    sample = review_sample(spark, medium_data).collect()
    for rule, population in findings.items():
        sampled_keys = {
            (row.file_name, row.row_pos) for row in sample if row.rule == rule
        }
        assert sampled_keys <= set(population)
        assert len(sampled_keys) == min(100, len(population))
        if len(population) >= 200:
            assert (
                30 <= len(sampled_keys & set(population[: len(population) // 2])) <= 70
            )
    assert all(row.population == len(findings[row.rule]) for row in sample)

    repartitioned_df = order_lines(spark, medium_data).repartition(5)
    resampled_df = sample_findings(
        Inspection(repartitioned_df, staged_files(spark, medium_data))
    )
    assert_same_rows(resampled_df, sample)
