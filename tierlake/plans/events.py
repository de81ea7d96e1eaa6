"""The application event dataset: typed columns with a small JSON object of properties."""

from tierlake.plans.dataset import Dataset
from tierlake.plans.schemas import APP_EVENT, INT, struct_of

EVENTS = Dataset(
    name="events",
    record_schema=APP_EVENT,
    payload=struct_of(k=INT),
    payload_column="props",
    required=("k",),
    position=("event_id",),
    key="action_id",
    identity=("user_id", "event_type", "ts"),
    event_time="ts",
    rules={
        "parse_ok": "parse_ok",
        "ts": "ts is not null",
        "value": "(value >= 0) is not false",
    },
    dimensions={"event_type": "coalesce(event_type, '')"},
)
