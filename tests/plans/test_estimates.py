"""Test approximate aggregations and sampling against exact results."""

from collections import Counter
from math import sqrt

import pyarrow.parquet as pq
import pytest

from lastro.plans.addresses.cleaning import approx_frequent_address_words
from lastro.plans.addresses.geography import approx_branches_per_state
from lastro.plans.companies.registry import registry_sample
from lastro.plans.statements.market import QUANTILES, approx_net_income_quantiles
from lastro.schemas.feeds import BANKS, REGISTRY
from lastro.schemas.statements import NET_INCOME
from lastro.sources.tables import read_registry
from lastro.sql_specs import load_sql
from tests.support.builders import make_arrow_table, write_tables
from tests.support.compare import configured, collect_sorted, run_sql


@pytest.fixture(params=["large", "hostile", "empty"])
def data_dir(request, data_root, datasets):
    """Return a dataset path. The large dataset has more distinct words and branches than a sketch can count exactly."""
    return {**datasets, "large": data_root / "sf0.1"}[request.param]


def test_approx_branch_counts_are_within_five_percent(spark, data_dir):
    _, exact_counts = run_sql(
        f"""SELECT upper(nullif(trim(uf, ' '), '')) AS state, year(day) AS year, count(*),
                count(DISTINCT (cnpj, sequencial_cnpj))
            FROM ({load_sql("dated_branches")}) GROUP BY GROUPING SETS ((state, year), (state))""",
        data_dir,
    )
    expected = [
        (*group, pytest.approx(branch_count, rel=0.05, abs=2))
        for *group, branch_count in exact_counts
    ]
    assert collect_sorted(approx_branches_per_state(spark, str(data_dir))) == expected


def test_frequent_words_include_all_heavy_hitters_and_no_rare_words(spark, data_dir):
    addresses_sql = load_sql("address_rows")
    _, words = run_sql(
        f"SELECT unnest(regexp_extract_all(endereco, '[^ ,]+')) FROM ({addresses_sql})",
        data_dir,
    )
    frequencies = {
        word: count / len(words) for (word,), count in Counter(words).items()
    }
    approx_counts = dict(
        collect_sorted(approx_frequent_address_words(spark, str(data_dir)))
    )
    assert {
        word for word, frequency in frequencies.items() if frequency >= 0.005
    } <= set(approx_counts)
    for word, occurrences in approx_counts.items():
        assert frequencies[word] >= 0.004
        assert occurrences / len(words) == pytest.approx(frequencies[word], abs=0.001)


def test_frequent_words_handle_maximum_number_of_heavy_hitters(
    spark, tmp_path, many_partitions
):
    words = [f"W{i}" for i in range(200)]
    write_tables(tmp_path, {BANKS.name: [{"endereco": ",".join(words)}] * 3})
    assert dict(
        collect_sorted(approx_frequent_address_words(spark, str(tmp_path)))
    ) == dict.fromkeys(words, 3)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, incomes_by_period = run_sql(
        f"""SELECT period, list({NET_INCOME} ORDER BY {NET_INCOME})
            FROM ({load_sql("clean_statements")}) WHERE {NET_INCOME} IS NOT NULL GROUP BY period""",
        data_dir,
    )
    quantile_rows = collect_sorted(approx_net_income_quantiles(spark, str(data_dir)))
    assert [row[:2] for row in quantile_rows] == [
        (period, len(incomes)) for period, incomes in incomes_by_period
    ]
    for (_, row_count, *estimates), (_, incomes) in zip(
        quantile_rows, incomes_by_period, strict=True
    ):
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            ranks = [
                rank
                for rank, income in enumerate(incomes, start=1)
                if income == estimate
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.01 * row_count + 1
            )


def test_sample_is_independent_of_file_splits(spark, tmp_path):
    registry_table = make_arrow_table(
        REGISTRY.table, [{"cnpj_raiz": str(i // 10)} for i in range(5000)]
    )
    pq.write_table(
        registry_table, tmp_path / f"{REGISTRY.name}.parquet", row_group_size=500
    )
    baseline_sample = collect_sorted(registry_sample(spark, str(tmp_path)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert collect_sorted(registry_sample(spark, str(tmp_path))) == baseline_sample


def test_sample_is_deterministic_ten_percent_without_replacement(spark, data_dir):
    registry_counts = Counter(collect_sorted(read_registry(spark, str(data_dir))))
    sample = collect_sorted(registry_sample(spark, str(data_dir)))
    assert Counter(sample) <= registry_counts
    assert abs(len(sample) - registry_counts.total() / 10) <= 2 + 1.5 * sqrt(
        registry_counts.total()
    )
    assert sample == collect_sorted(registry_sample(spark, str(data_dir)))
