"""The shop's JSON files in both forms. All records are made up for the tests."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from shoplens.sources.shop_json import ENTITIES, load_shop_json, read_entity
from shoplens.sources.storage import read_published

RECORDS = {
    "categories": [{"category_id": "c1", "name": "Ünique", "subcategories": [{"subcategory_id": "s", "name": "n", "profit_margin": 0.1}]}, {"category_id": "c2"}],
    "products": [{"product_id": "p1", "base_price": 12.3, "price_history": [{"price": 12.3, "date": "2026-01-01T10:00:00"}], "unknown": {"x": 1}},
                 {"product_id": "p2", "base_price": None, "price_history": None}, {"product_id": "p3", "base_price": 0.05}],
    "users": [{"user_id": "u1", "registration_date": "2026-01-01T10:00:00.000001"}],
    "transactions": [{"transaction_id": "t1", "total": 5, "items": [{"product_id": "p1", "quantity": 2}, {"product_id": "p1"}]}],
    "sessions": [{"session_id": "a", "user_id": "u1", "start_time": "2026-01-01T10:00:00", "page_views": [{"page_type": "home"}],
                  "cart_contents": {"p1": {"quantity": 1, "price": 12.3}}}, {"session_id": "b", "user_id": None, "page_views": [{}, {}]}],
}


def write(folder: Path, form: str) -> str:
    for entity, records in RECORDS.items():
        (folder / entity).mkdir(parents=True)
        texts = {"array": json.dumps(records), "lines": "\n".join(map(json.dumps, records)), "pretty": json.dumps(records, indent=2)}
        (folder / entity / "part.json").write_text(texts[form])
    return str(folder)


@pytest.mark.parametrize("form", ["array", "lines", "pretty"])
def test_all_forms_load_alike(spark, tmp_path, form):
    source, target = write(tmp_path / "in", form), str(tmp_path / "out")
    want = {"categories": (2, 0, 1, None), "products": (3, 0, 1, Decimal("12.35")), "users": (1, 0, 0, None),
            "transactions": (1, 0, 2, Decimal("5.00")), "sessions": (2, 1, 3, None)}
    for _ in range(2):  # a rerun replaces the tables
        report = load_shop_json(spark, source, target, multi_line=form == "pretty")
        assert {r["entity"]: tuple(r)[1:] for r in report.collect()} == want
        tables = {entity: read_published(spark, f"{target}/{entity}", schema).collect() for entity, schema in ENTITIES.items()}
        assert [len(rows) for rows in tables.values()] == [2, 3, 1, 1, 1]
    session = tables["sessions"][0]
    assert session["cart_contents"]["p1"]["price"] == Decimal("12.30") and str(session["start_time"]) == "2026-01-01 10:00:00"
    assert tables["users"][0]["registration_date"].microsecond == 1
    assert [r["session_id"] for r in read_published(spark, f"{target}/sessions_without_user").collect()] == ["b"]


@pytest.mark.parametrize("text", ['[{"user_id": "u1"}, {"user_id": ', '{"user_id": "u1"}\n{"user_id" "u2"}', '[{"user_id": "u1", "registration_date": "soon"}]'])
def test_malformed_files_stop_the_load(spark, tmp_path, text):
    (tmp_path / "users.json").write_text(text)
    with pytest.raises(Exception, match="(?i)malformed"):
        read_entity(spark, str(tmp_path / "users.json"), "users").collect()
