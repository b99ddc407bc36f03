import json
from collections import defaultdict

import pytest

from tests.support import read_rows, collect_tuples
from vigilake.intel.queries import export_threat_events


def without_nulls(value):
    if isinstance(value, dict):
        return {
            key: without_nulls(item) for key, item in value.items() if item is not None
        }
    return list(map(without_nulls, value)) if isinstance(value, list) else value


@pytest.mark.parametrize("dataset", ["data_dir", "hostile_dir"])
def test_exported_documents_include_all_stored_event_data(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    orgs, orgcs, feeds = (
        {row["id"]: row for row in read_rows(dataset_dir, f"intel_{name}")}
        for name in ("orgs", "orgcs", "feeds")
    )
    for organisation in [*orgs.values(), *orgcs.values()]:
        organisation["local"] = organisation.pop("is_local")
    attributes_by_event = defaultdict(list)
    for row in sorted(
        read_rows(dataset_dir, "intel_attributes"), key=lambda row: row["attribute_id"]
    ):
        attribute = {
            name.removeprefix("attribute_"): value for name, value in row.items()
        }
        attributes_by_event[attribute["event_id"]].append(attribute)

    expected = {}
    excluded_fields = {"enabled": None, "distribution": None}
    for event in read_rows(dataset_dir, "intel_events"):
        feed_ids, attributes = event.pop("feed_id"), attributes_by_event[event["id"]]
        event["date"], event["timestamp"] = event.pop("event_date"), event.pop(
            "event_timestamp"
        )
        event["Org"], event["Orgc"] = orgs.get(event["org_id"]), orgcs.get(
            event["orgc_id"]
        )
        event["Feed"] = feed_ids and [
            feeds.get(i, {"id": i}) | excluded_fields for i in feed_ids
        ]
        expected[event["id"]] = (
            len(attributes),
            without_nulls({"Event": event | {"Attribute": attributes}}),
        )
    exported = collect_tuples(export_threat_events(spark, dataset_dir))
    assert len(exported) == len(expected)
    assert {
        event_id: (count, json.loads(body)) for event_id, count, body in exported
    } == expected
