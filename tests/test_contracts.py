"""Contract loading and the well-formedness rules."""

from decimal import Decimal

import pytest

from feedkeeper import tables
from feedkeeper.contracts import ContractError, FeedContract, FieldSpec
from tests.support import data_root


def base_fields(**overrides):
    fields = {
        "event_id": FieldSpec("event_id", "string", True),
        "event_time": FieldSpec("event_time", "timestamp", True),
        "ingested_at": FieldSpec("ingested_at", "timestamp", True),
        "order_id": FieldSpec("order_id", "string", True),
    }
    fields.update(overrides)
    return tuple(fields.values())


def contract(fields, business_keys=("order_id",)):
    return FeedContract("orders", 1, "order-service", "event_id", "event_time", business_keys, ("event_date",), fields)


def test_registry_loads_every_contract_with_its_fields(spark):
    registry = tables.contracts(spark, data_root("sf0.001"))
    assert {"orders:v1", "payments:v1", "inventory_movements:v1", "shipments:v1", "returns:v1"} <= set(registry)
    orders = registry["orders:v1"]
    assert orders.business_keys == ("order_id",)
    assert orders.field_names[:3] == ["event_id", "event_time", "ingested_at"]
    assert orders.field("customer_email").pii_action == "sha256"
    assert orders.field("gross_amount").minimum_literal() == Decimal("0.00")
    assert registry["returns:v1"].field("quantity").minimum_literal() == 1


def test_a_business_key_must_be_required():
    with pytest.raises(ContractError):
        contract(base_fields(order_id=FieldSpec("order_id", "string", False))).validate()


def test_field_names_must_be_unique():
    fields = base_fields() + (FieldSpec("event_id", "string", True),)
    with pytest.raises(ContractError):
        contract(fields).validate()


def test_unknown_types_and_privacy_actions_are_rejected():
    with pytest.raises(ContractError):
        contract(base_fields(extra=FieldSpec("extra", "float", False))).validate()
    with pytest.raises(ContractError):
        contract(base_fields(extra=FieldSpec("extra", "string", False, pii_action="md5"))).validate()


def test_silver_layout_drops_removed_fields_and_appends_lineage():
    c = contract(base_fields(device=FieldSpec("device", "string", False, pii_action="drop"))).validate()
    assert c.silver_columns() == [
        "event_id",
        "event_time",
        "ingested_at",
        "order_id",
        "event_date",
        "source_system",
        "contract_version",
        "processed_at",
    ]
