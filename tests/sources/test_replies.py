from datetime import date
from urllib.error import HTTPError

import pytest

from lastro.plans.ingest.bronze import scan_feeds
from lastro.schemas.feeds import BANKS, BRANCHES, REGISTRY, RESPONSES
from lastro.sources import http
from lastro.sources.odata import (
    ODataSource,
    find_incomplete_responses,
    record_responses,
)
from tests.support.builders import make_df, make_reply, table, write_tables
from tests.support.compare import collect_sorted

FETCHED_AT = "2024-06-01 08:00"


@pytest.fixture(params=["json files", "table"])
def recorded(request, spark, tmp_path) -> str:
    responses = [
        make_reply(
            BANKS,
            FETCHED_AT,
            [{"cnpj": "1", "nome_instituicao": "A"}, {"cnpj": "2"}, {"cnpj": "3"}],
            row_cap=2,
        ),
        make_reply(BRANCHES, FETCHED_AT, [{"cnpj": "4"}], http_status=500),
        make_reply(
            REGISTRY,
            FETCHED_AT,
            [{"cnpj_raiz": "5", "nome_entidade": "E"}, {"cnpj_raiz": "6"}],
            as_of="2020-01-01",
        ),
        make_reply(REGISTRY, FETCHED_AT, [{"cnpj_raiz": "7"}], as_of="2020-01-02"),
    ]
    if request.param == "table":
        write_tables(tmp_path / "recorded", {RESPONSES.name: responses})
    else:
        record_responses(
            make_df(spark, RESPONSES, responses), str(tmp_path / "recorded")
        )
    return str(tmp_path / "recorded")


def test_scan_applies_row_caps_and_reports_incomplete_responses(
    spark, warehouse, recorded
):
    source = ODataSource(recorded)
    rows = collect_sorted(scan_feeds(source, warehouse), "cnpj", "name")
    assert rows == [("1", "A"), ("2", None), ("5", "E"), ("6", None), ("7", None)]
    assert collect_sorted(
        find_incomplete_responses(source.replies(spark)), "reason"
    ) == [("capped",), ("http_error",)]


def test_source_options_filter_scan(spark, recorded):
    source = ODataSource(recorded, [REGISTRY.entity_set], [date(2020, 1, 1)], row_cap=1)
    records_df = source.records(spark, REGISTRY)
    assert collect_sorted(records_df, "cnpj_raiz") == [("5",)]
    assert set(REGISTRY.fields) < set(records_df.columns)


def test_live_requests_format_snapshot_dates_month_first(spark):
    source = ODataSource(
        "https://api.example/",
        [BRANCHES.entity_set, REGISTRY.entity_set],
        [date(2020, 1, 31)],
        10,
    )
    assert [
        url.rpartition("/")[2]
        for (url,) in collect_sorted(source.requests(spark), "url")
    ] == [
        "EntidadesSupervisionadas(dataBase=@dataBase)?@dataBase='01-31-2020'&$top=10&$format=json",
        "Agencias?$top=10&$format=json",
    ]
    with pytest.raises(ValueError, match="Unknown"):
        ODataSource("https://api.example/", ["Outros"])


def test_fetch_returns_http_error_status(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", None, None)

    monkeypatch.setattr(http, "urlopen", raise_http_error)
    assert http.fetch("https://api.example/", 5) == (429, None)


def test_recorded_response_without_row_cap_returns_all_records(spark, tmp_path):
    (tmp_path / BANKS.entity_set).mkdir()
    (tmp_path / BANKS.entity_set / "current.json").write_text(
        make_reply(BANKS, FETCHED_AT, [{}] * 100_500)["body"]
    )
    assert ODataSource(str(tmp_path)).records(spark, BANKS).count() == 100_500


def test_reading_records_warns_about_capped_responses(spark, recorded, caplog):
    ODataSource(recorded).records(spark, BANKS)
    assert "1 replies are capped" in caplog.text
