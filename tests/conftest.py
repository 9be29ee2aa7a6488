"""Shared fixtures for the Spark session and source datasets."""

from __future__ import annotations

import os

import pytest

from finstress.plans.models import Models
from finstress.session import build_session
from tests.odd_book import generate_edge_case_tables
from tests.support import table_rows, make_transaction, user, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
            # Results must not depend on the time zone, so the tests run in one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def test_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_book(test_data) -> str:
    return f"{test_data}/sf0.001"


@pytest.fixture(scope="session")
def medium_book(test_data) -> str:
    return f"{test_data}/sf0.01"


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def mixed_book(tmp_path_factory, small_book) -> str:
    """The small dataset with the edge-case rows appended."""
    tables = {
        name: table_rows(small_book, name) + rows
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_book(tmp_path_factory) -> str:
    """Eighteen transactions with hand-calculated expected results."""
    users = [
        user("u1", "financially_distressed"),
        user("u2", "gig_worker"),
        user("u3", "financially_distressed"),
        user("u4", "high_earner"),
    ]
    transactions = [
        make_transaction("t01", "u1", "2024-01-02", "transfer_in", 4000, "credit"),
        make_transaction("t02", "u1", "2024-01-03", "rent", 1000),
        make_transaction("t03", "u1", "2024-02-01", "transfer_in", 1000, "credit"),
        make_transaction("t04", "u1", "2024-02-03", "groceries", 600),
        make_transaction("t05", "u1", "2024-02-05", "atm_cash", 150),
        make_transaction("t06", "u1", "2024-04-01", "transfer_in", 400, "credit"),
        make_transaction("t07", "u1", "2024-04-06", "payday_loan", 300),
        make_transaction("t08", "u1", "2024-04-06", "payday_loan", 250),
        make_transaction("t09", "u1", "2024-04-07", "atm_cash", 250),
        make_transaction("t10", "u2", "2024-01-07", "gambling", 80),
        make_transaction("t11", "u2", "2024-02-29", "transfer_in", 2000, "credit"),
        make_transaction("t12", "u2", "2024-03-01", "transfer_in", 2000, "credit"),
        make_transaction("t13", "u2", "2024-03-02", "rent", 3000),
        make_transaction("t14", "u3", "2024-01-10", "transfer_in", 1000, "credit"),
        make_transaction("t15", "u3", "2024-01-11", "dining", 60),
        make_transaction("t16", "u3", "2024-02-12", "transfer_in", 3000, "credit"),
        make_transaction("t17", "u3", "2024-04-15", "fuel", 40),
        make_transaction("t18", "u9", "2024-01-15", "retail", 99),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        raw_transactions=transactions[::-1],
        raw_users=users,
    )


@pytest.fixture(scope="session")
def odd_models(spark, odd_book) -> Models:
    return Models.read(spark, odd_book)


@pytest.fixture
def models_of(spark, tmp_path_factory):
    """Factory that builds models from transactions; users default to one per distinct ``user_id``."""

    def build_models(transactions, users=None) -> Models:
        users = users or [
            user(user_id) for user_id in {row["user_id"] for row in transactions}
        ]
        folder = tmp_path_factory.mktemp("book")
        return Models.read(
            spark, write_tables(folder, raw_transactions=transactions, raw_users=users)
        )

    return build_models


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
