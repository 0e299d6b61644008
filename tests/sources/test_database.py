"""Tests for JDBC connection settings."""

import uuid
from datetime import date

import pytest
from lastro.sources.database import Database
from lastro.sources.tables import read_table
from tests.support.builders import table


@pytest.fixture
def name() -> str:
    return f"rows_{uuid.uuid4().hex}"


def test_reads_settings_from_environment_and_hides_password(monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("LASTRO_JDBC_URL", "jdbc:x://db.example/a")
    monkeypatch.setenv("LASTRO_JDBC_PASSWORD", "s3cret")
    assert Database.from_environment() == Database(
        "jdbc:x://db.example/a", {"password": "s3cret"}
    )
    assert "s3cret" not in repr(Database.from_environment())
    monkeypatch.delenv("LASTRO_JDBC_URL")
    assert Database.from_environment() is None
