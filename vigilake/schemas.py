"""Schemas for all input and stored tables. Timestamps are timezone-naive and represent UTC."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
TEXT_LIST = ArrayType(TEXT)
TEXT_MAP = MapType(TEXT, TEXT)


def struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Prune a schema to the named fields so that a parser can skip the rest."""
    return StructType([schema[name] for name in names])


# Log lines

LOG_LINE = struct(
    record_id=LONG,
    timegenerated_utc=TIME,
    eventtime_utc=TIME,
    computer=TEXT,
    hostip=TEXT,
    facility=TEXT,
    severity_level=TEXT,
    processname=TEXT,
    processid=INT,
    duration_ms=DOUBLE,
    syslogmessage=TEXT,
)

EXPORT_LINE = struct(
    line_id=LONG,
    export_no=INT,
    record_id=LONG,
    timegenerated_local=TEXT,
    eventtime_local=TEXT,
    **{column.name: column.dataType for column in LOG_LINE.fields[3:]},
)

# Maps export line columns to their headers in a log export file.
EXPORT_HEADER = {
    "record_id": "Record Id",
    "timegenerated_local": "TimeGenerated [Abu Dhabi, Muscat]",
    "eventtime_local": "EventTime [Abu Dhabi, Muscat]",
    "computer": "Computer",
    "hostip": "HostIP",
    "facility": "Facility",
    "severity_level": "Severity Level",
    "processname": "ProcessName",
    "processid": "ProcessID",
    "duration_ms": "Duration (ms)",
    "syslogmessage": "SyslogMessage",
}

EXPORT_FILE = struct(file_id=LONG, file_name=TEXT, landed_at=TIME, content=BinaryType())

# Threat-sharing platform responses, with field names matching the source JSON

RESPONSE = struct(response_id=LONG, fetched_at=TIME, body=TEXT)

FEED_SCHEMA = struct(
    id=TEXT,
    name=TEXT,
    url=TEXT,
    provider=TEXT,
    source_format=TEXT,
    enabled=FLAG,
    distribution=TEXT,
)

FEED_LIST_SCHEMA = ArrayType(struct(Feed=FEED_SCHEMA))

ORGANISATION_SCHEMA = struct(id=TEXT, name=TEXT, uuid=TEXT, local=FLAG)

EVENT_FEED_SCHEMA = struct(
    id=TEXT,
    name=TEXT,
    url=TEXT,
    provider=TEXT,
    source_format=TEXT,
    lookup_visible=FLAG,
    event_uuids=TEXT_LIST,
)

ATTRIBUTE_SCHEMA = struct(
    id=TEXT,
    type=TEXT,
    category=TEXT,
    to_ids=FLAG,
    uuid=TEXT,
    event_id=TEXT,
    distribution=TEXT,
    timestamp=TEXT,
    comment=TEXT,
    sharing_group_id=TEXT,
    deleted=FLAG,
    disable_correlation=FLAG,
    object_id=TEXT,
    object_relation=TEXT,
    first_seen=TEXT,
    last_seen=TEXT,
    value=TEXT,
)

EVENT_SCHEMA = struct(
    id=TEXT,
    orgc_id=TEXT,
    org_id=TEXT,
    date=TEXT,
    threat_level_id=TEXT,
    info=TEXT,
    published=FLAG,
    uuid=TEXT,
    attribute_count=TEXT,
    analysis=TEXT,
    timestamp=TEXT,
    distribution=TEXT,
    proposal_email_lock=FLAG,
    locked=FLAG,
    publish_timestamp=TEXT,
    sharing_group_id=TEXT,
    disable_correlation=FLAG,
    extends_uuid=TEXT,
    protected=FLAG,
    event_creator_email=TEXT,
    Org=ORGANISATION_SCHEMA,
    Orgc=ORGANISATION_SCHEMA,
    Feed=ArrayType(EVENT_FEED_SCHEMA),
    Attribute=ArrayType(ATTRIBUTE_SCHEMA),
    Object=ArrayType(struct(id=TEXT, name=TEXT, Attribute=ArrayType(ATTRIBUTE_SCHEMA))),
)

# Stored threat intelligence

STORED_EVENT_SCHEMA = struct(
    id=TEXT,
    orgc_id=TEXT,
    org_id=TEXT,
    feed_id=TEXT_LIST,
    event_date=TEXT,
    threat_level_id=TEXT,
    info=TEXT,
    published=FLAG,
    uuid=TEXT,
    attribute_count=TEXT,
    analysis=TEXT,
    event_timestamp=TEXT,
    distribution=TEXT,
    proposal_email_lock=FLAG,
    locked=FLAG,
    publish_timestamp=TEXT,
    sharing_group_id=TEXT,
    disable_correlation=FLAG,
    extends_uuid=TEXT,
    protected=FLAG,
    event_creator_email=TEXT,
)

STORED_ATTRIBUTE_SCHEMA = struct(
    **{f"attribute_{field.name}": field.dataType for field in ATTRIBUTE_SCHEMA}
)

STORED_ORGANISATION_SCHEMA = struct(id=TEXT, name=TEXT, uuid=TEXT, is_local=FLAG)

# The message stream

ENVELOPE_SCHEMA = struct(
    body=TEXT,
    partition_id=TEXT,
    message_offset=TEXT,
    sequence_number=TEXT,
    enqueued_time=TIME,
    publisher=TEXT,
    partition_key=TEXT,
    properties=TEXT_MAP,
    system_properties=TEXT_MAP,
)

# Raw schema of one element of a message's "records" array. TimeGenerated is still a string.
RECORD_SCHEMA = struct(
    AdditionalData=struct(
        alertsCount=INT,
        bookmarksCount=INT,
        commentsCount=INT,
        alertProductNames=TEXT_LIST,
        tactics=TEXT_LIST,
        techniques=TEXT_LIST,
    ),
    Action=TEXT,
    TimeGenerated=TEXT,
    Active=FLAG,
    ConfidenceScore=DOUBLE,
    Description=TEXT,
    DomainName=TEXT,
    ExternalIndicatorId=TEXT,
    FileHashType=TEXT,
    FileHashValue=TEXT,
    NetworkSourceIP=TEXT,
    SourceSystem=TEXT,
    Tags=TEXT,
    TenantId=TEXT,
    ThreatType=TEXT,
    TrafficLightProtocolLevel=TEXT,
    Type=TEXT,
    Url=TEXT,
    Owner=struct(objectId=TEXT, email=TEXT, assignedTo=TEXT, userPrincipalName=TEXT),
)
