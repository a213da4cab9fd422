"""The canonical event schema and each feed's field mapping."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

Columns = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""

# Event fields as (canonical name, French name, English name, data type).
_FIELDS = (
    ("event_id", "id_evenement", "evt_id", "string"),
    ("event_timestamp_raw", "horodatage", "ts", "string"),
    ("user_id", "identifiant_utilisateur", "uid", "string"),
    ("ip_address", "adresse_ip", "source_ip", "string"),
    ("country_code", "pays", "region", "string"),
    ("device_type", "type_appareil", "device_class", "string"),
    ("operating_system", "systeme_exploitation", "platform", "string"),
    ("event_type", "type_evenement", "action", "string"),
    ("session_id", "id_session", "sess_id", "string"),
    ("latitude", "latitude", "lat", "double"),
    ("longitude", "longitude", "lng", "double"),
    ("request_latency_ms", "latence_requete_ms", "delay_ms", "int"),
    ("auth_method", "methode_authentification", "auth_type", "string"),
    ("account_age_days", "age_compte_jours", "account_days", "int"),
    ("uses_vpn", "utilise_vpn", "via_vpn", "boolean"),
    ("device_fingerprint", "empreinte_appareil", "device_hash", "string"),
)

EVENT_FIELDS: Columns = {name: data_type for name, _, _, data_type in _FIELDS}


@dataclass(frozen=True)
class Vocabulary:
    """A feed's source tag, mapping of canonical to source field names, and event ID prefix.

    Only ``event_id`` must be mapped. Fields that the feed does not send are null in its events.
    """

    source: str
    names: Mapping[str, str]
    id_prefix: str = ""

    def __post_init__(self) -> None:
        if not {"event_id"} <= self.names.keys() <= EVENT_FIELDS.keys():
            raise ValueError(
                f"{self.source} must name event_id, and no fields other than {list(EVENT_FIELDS)}"
            )

    @property
    def id_field(self) -> str:
        """The source ID field, whose presence routes a message to this feed."""
        return self.names["event_id"]


def merge_declared_fields(vocabularies: Iterable[Vocabulary]) -> Columns:
    """Merge the feeds' source fields into one schema. Raises ``ValueError`` if a shared field has conflicting types."""
    fields: dict[str, str] = {}
    for vocabulary in vocabularies:
        for name, source_name in vocabulary.names.items():
            if fields.setdefault(source_name, EVENT_FIELDS[name]) != EVENT_FIELDS[name]:
                raise ValueError(
                    f"{source_name} is {EVENT_FIELDS[name]} for {vocabulary.source} but {fields[source_name]} elsewhere"
                )
    return fields


FRENCH = Vocabulary(
    "producer1", {name: french for name, french, _, _ in _FIELDS}, id_prefix="EV_"
)
ENGLISH = Vocabulary(
    "producer2", {name: english for name, _, english, _ in _FIELDS}, id_prefix="E"
)
VOCABULARIES = (FRENCH, ENGLISH)

RAW_FIELDS = merge_declared_fields(VOCABULARIES)

NORMALIZED_COLUMNS: Columns = {
    "event_id": "string",
    "event_timestamp_raw": "string",
    "event_timestamp": "timestamp",
    **EVENT_FIELDS,
    "source_producer": "string",
    "normalization_timestamp": "bigint",
}

# Consumers receive the raw timestamp string as "timestamp"; the parsed timestamp is not published.
PUBLISHED_COLUMNS: Columns = {
    "timestamp" if name == "event_timestamp_raw" else name: data_type
    for name, data_type in NORMALIZED_COLUMNS.items()
    if name != "event_timestamp"
}

# Nulls in these fields are filled with DEFAULT_VALUE.
DEFAULTED_FIELDS = ("device_type", "operating_system", "auth_method")
DEFAULT_VALUE = "unknown"

# Fields a feed must send for its events to be usable downstream.
ESSENTIAL_FIELDS = (
    "event_timestamp_raw",
    "user_id",
    "ip_address",
    "country_code",
    "event_type",
)

EVENT_KEY = ("source_producer", "event_id")
NON_NULLABLE_COLUMNS = (*EVENT_KEY, "normalization_timestamp")
LOG_POSITION = ("log_partition", "log_offset")
LOG_ENVELOPE = (*LOG_POSITION, "record_time", "msg_key")

LOG_COLUMNS: Columns = {
    "log_partition": "int",
    "log_offset": "bigint",
    "record_time": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}


def project_vocabularies(
    fields: Iterable[str], vocabularies: Iterable[Vocabulary] = VOCABULARIES
) -> list[Vocabulary]:
    """Return copies of the vocabularies restricted to ``event_id`` and the given canonical ``fields``."""
    selected_fields = {"event_id", *fields}
    return [
        replace(
            vocabulary,
            names={
                name: source_name
                for name, source_name in vocabulary.names.items()
                if name in selected_fields
            },
        )
        for vocabulary in vocabularies
    ]


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string for Spark readers and ``from_json``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
