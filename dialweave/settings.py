"""Deployment configuration: record layouts, attribute names, limits and output options.

Every setting has a default. A TOML file overrides only the keys it specifies, section by section.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

# A number, account or device with more peers than this is treated as a hub or shared identifier, not a personal one.
SIZE_LIMIT = 100
# Minimum number of shared contacts required to compare two numbers.
MIN_OVERLAP = 3
# Sentinel position for a line's last field, regardless of the field count.
LAST_FIELD = -1

DECODE_POLICIES = ("quarantine", "fail", "replace", "ignore")
AREA, SEGMENT = "area", "segment"
CLEANING_STEPS = ("unquote", "trim", "prefix")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Layout:
    """Field layout of a delimited record.

    ``fields`` maps names to 1-based positions. ``delimiter`` is a regular expression. ``base64``
    lists the Base64-encoded fields. A line with fewer than ``min_fields`` fields is invalid for every job.
    """

    fields: Mapping[str, int]
    delimiter: str = "\t"
    base64: Sequence[str] = ()
    min_fields: int = 1

    def __post_init__(self) -> None:
        _require(bool(self.delimiter), "a layout needs a delimiter")
        for name, position in self.fields.items():
            _require(
                position >= 1 or position == LAST_FIELD,
                f"position of {name!r} must be 1 or more, or -1",
            )

    def width(self, names: Sequence[str]) -> int:
        """Return the minimum field count a line needs to contain all of ``names``."""
        unknown = [name for name in names if name not in self.fields]
        _require(not unknown, f"the layout gives no position for {', '.join(unknown)}")
        return max([self.min_fields, *(self.fields[name] for name in names)])


CALL_LAYOUT = Layout(
    {"record_id": 1, "caller": 2, "callee": 3, "start_ts": 4, "duration_s": 5}
)
VISIT_LAYOUT = Layout(
    {
        "visit_id": 1,
        "visit_ts": 2,
        "subscriber": 3,
        "device_id": 4,
        "host": 5,
        "url": 6,
        "referrer": 7,
        "cookie": 8,
    },
    base64=("referrer",),
)
BROADBAND_LAYOUT = Layout(
    {"login": 1, "visit_ts": 2, "client_address": 3, "referrer": 4, "url": 5},
    delimiter=r"\|",
    base64=("referrer",),
)
CUSTOMER_LAYOUT = Layout(
    {
        "name": 1,
        "age": 2,
        "number": 3,
        "remove_flag": 4,
        "opened": 5,
        "identity": LAST_FIELD,
    },
    min_fields=6,
)
PUT_LAYOUT = Layout({"put_id": 1, "row_key": 2, "written_at": 3, "cell_value": 4})


@dataclass(frozen=True)
class SubjectAttributes:
    """Request list attribute names for the phone number, case id, subject id and identity key."""

    tel: str = "tel"
    caseid: str = "caseid"
    guid: str = "guid"
    sfz: str = "sfz"


@dataclass(frozen=True)
class AccountRule:
    """Rule for extracting a chat account from the referrer's query ``parameter`` in requests to ``hosts``."""

    hosts: Sequence[str] = ("sns.pic.example", "biz.pic.example")
    parameter: str = "uin"


@dataclass(frozen=True)
class ListRules:
    """The list size limit, whether the list builders apply it, and the field used to rank peers."""

    size_limit: int = SIZE_LIMIT
    limited: bool = True
    rank_by: str = "total"

    def __post_init__(self) -> None:
        _require(self.size_limit >= 1, "lists.size_limit must be 1 or more")
        _require(
            self.rank_by in ("total", "periods"),
            "lists.rank_by must be 'total' or 'periods'",
        )

    @property
    def optional_limit(self) -> int | None:
        return self.size_limit if self.limited else None


@dataclass(frozen=True)
class Reports:
    """Top-N limits for ranked reports, and the minimum shared contact count for a candidate."""

    similar_numbers: int = 5
    customer_numbers: int = 5
    top_hosts: int = 100_000
    min_overlap: int = MIN_OVERLAP


@dataclass(frozen=True)
class NamedFiles:
    """Field names by file name pattern (``*`` and ``?`` are wildcards; the first match is used)."""

    fields: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {"*": ("name", "age")}
    )
    count_by: str = "name"
    record_delimiter: str | None = None
    max_line_length: int | None = None


@dataclass(frozen=True)
class CodeList:
    """File format of a list of area codes or number segments. Without a ``separator``, each line is a single column.

    ``cleaning`` steps can remove all double quotes (unquote), spaces and tabs around the code (trim), and anything
    after the code's digits (prefix).
    """

    kind: str
    separator: str | None = None
    column: int = 1
    city_column: int | None = None
    cleaning: Sequence[str] = ()

    def __post_init__(self) -> None:
        _require(
            self.kind in (AREA, SEGMENT),
            f"the kind of a code list must be {AREA!r} or {SEGMENT!r}",
        )
        _require(
            self.column >= 1 or self.column == LAST_FIELD,
            "the column of a code list must be 1 or more, or -1",
        )
        _require(
            set(self.cleaning) <= set(CLEANING_STEPS),
            f"a code list's cleaning must be among {CLEANING_STEPS}",
        )


@dataclass(frozen=True)
class CodeFiles:
    """Code list formats by file name. If lists conflict on a segment's city, the later list takes precedence."""

    lists: Mapping[str, CodeList] = field(
        default_factory=lambda: {
            "areas.txt": CodeList(AREA, cleaning=("trim", "prefix")),
            "segments.tsv": CodeList(SEGMENT, "\t", column=2, city_column=1),
            "segments.csv": CodeList(
                SEGMENT, ",", column=2, city_column=1, cleaning=("unquote",)
            ),
        }
    )

    def __post_init__(self) -> None:
        _require(bool(self.lists), "codes.lists must name at least one file")
        formats = {
            name: spec if isinstance(spec, CodeList) else CodeList(**spec)
            for name, spec in self.lists.items()
        }
        object.__setattr__(self, "lists", formats)


@dataclass(frozen=True)
class Pseudonyms:
    """The salt and the hash algorithms to apply to each customer field. The salt has no default."""

    salt: str | None = field(default=None, repr=False)
    columns: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "number": ("sha256",),
            "identity": ("md5", "sha1", "sha256", "sm3"),
        }
    )

    def required_salt(self) -> str:
        _require(
            bool(self.salt),
            "set pseudonyms.salt: unsalted digests of numbers are easy to reverse",
        )
        return self.salt


@dataclass(frozen=True)
class KeySpread:
    """Partitioning of the keyed table: the number of key ``ranges`` and salt ``buckets``.

    Each load writes ``table_buckets`` files per range. If 0, the bucket count scales with the table size, keeping each
    bucket within a small multiple of ``bucket_bytes``. The table is compacted after every ``compact_after`` additional
    loads (0 disables this). A backlog is split into ``loads`` batches.
    """

    ranges: int = 10
    buckets: int = 20
    table_buckets: int = 0
    bucket_bytes: int = 1024**3
    compact_after: int = 64
    loads: int = 3

    def __post_init__(self) -> None:
        _require(
            min(self.ranges, self.buckets, self.loads) >= 1,
            "keys.ranges, buckets and loads must be 1 or more",
        )
        _require(
            min(self.table_buckets, self.compact_after) >= 0,
            "keys.table_buckets or compact_after is negative",
        )
        _require(self.bucket_bytes >= 1, "keys.bucket_bytes must be 1 or more")


@dataclass(frozen=True)
class Output:
    """Number of files per text output. If unset, it depends on the data size."""

    files: int | None = None


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings: polling interval, file name glob and maximum files per micro-batch.

    With ``until_idle``, the stream processes the available input and stops, which suits scheduled runs. A log collector
    fails after ``failed_looks`` consecutive failed polls. It also fails if a file disappears between planning and
    reading a batch, unless ``fail_on_loss`` is disabled, in which case the file is reported as lost.
    """

    poll_ms: int = 500
    file_glob: str = "*"
    files_per_batch: int = 1000
    until_idle: bool = False
    failed_looks: int = 10
    fail_on_loss: bool = True

    def __post_init__(self) -> None:
        _require(self.files_per_batch >= 1, "stream.files_per_batch must be 1 or more")


@dataclass(frozen=True)
class GatewayLogs:
    """File names and character sets for the gateway agents' log directories. ``charsets`` is keyed by agent.

    A tailed log is delivered in batches of ``batch_lines`` lines (0 means unlimited). Per agent, each commit includes
    at most ``batches_at_once`` batches and ``batch_bytes`` bytes, rounded up to the end of a line. Files with one of
    the ``packed_suffixes`` are compressed copies and are not tailed. With copytruncate log rotation, the live
    file must be truncated within ``copy_wait_ms`` of the last write to the copy.
    """

    live_file: str = "gateway.log"
    date_pattern: str = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    charsets: Mapping[str, str] = field(default_factory=dict)
    on_invalid_bytes: str = "quarantine"
    packed_suffixes: Sequence[str] = (
        ".bz2",
        ".gz",
        ".lz4",
        ".snappy",
        ".tar",
        ".tgz",
        ".xz",
        ".z",
        ".zip",
        ".zst",
    )
    copy_wait_ms: int = 2000
    batch_lines: int = 100
    batches_at_once: int = 1000
    batch_bytes: int = 256 * 1024 * 1024

    def __post_init__(self) -> None:
        _require(
            self.on_invalid_bytes in DECODE_POLICIES,
            f"logs.on_invalid_bytes must be one of {DECODE_POLICIES}",
        )
        _require(
            self.batch_lines >= 0 and self.batch_bytes >= 1,
            "logs.batch_lines or logs.batch_bytes is too small",
        )
        _require(self.batches_at_once >= 1, "logs.batches_at_once must be 1 or more")
        for agent, charset in self.charsets.items():
            try:
                "".encode(charset)
            except LookupError:
                raise ValueError(
                    f"logs.charsets names an unknown character set for {agent}: {charset}"
                ) from None


@dataclass(frozen=True)
class Offers:
    """Batch size and retry policy for delivering events to a destination.

    Retries back off exponentially from ``first_wait_ms`` up to ``longest_wait_ms``. If ``per_run`` is set, the job
    fails after that many attempts for a batch and retries it on the next run.
    """

    batch_events: int = 100
    first_wait_ms: int = 250
    longest_wait_ms: int = 4000
    per_run: int = 0

    def __post_init__(self) -> None:
        _require(self.batch_events >= 1, "offers.batch_events must be 1 or more")
        _require(
            min(self.first_wait_ms, self.longest_wait_ms, self.per_run) >= 0,
            "offers has a negative setting",
        )

    def wait_ms(self, attempt: int) -> int:
        """Return the backoff delay before the given 1-based attempt."""
        return (
            0
            if attempt == 1
            else min(self.first_wait_ms << (attempt - 2), self.longest_wait_ms)
        )


@dataclass(frozen=True)
class Settings:
    """All sections of the configuration file."""

    calls: Layout = CALL_LAYOUT
    visits: Layout = VISIT_LAYOUT
    broadband: Layout = BROADBAND_LAYOUT
    customers: Layout = CUSTOMER_LAYOUT
    puts: Layout = PUT_LAYOUT
    subjects: SubjectAttributes = SubjectAttributes()
    accounts: AccountRule = AccountRule()
    lists: ListRules = ListRules()
    reports: Reports = Reports()
    named_files: NamedFiles = NamedFiles()
    codes: CodeFiles = CodeFiles()
    pseudonyms: Pseudonyms = Pseudonyms()
    keys: KeySpread = KeySpread()
    output: Output = Output()
    stream: Pace = Pace()
    logs: GatewayLogs = GatewayLogs()
    offers: Offers = Offers()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Return the defaults overridden by a TOML document. Unknown keys raise an error."""
        return _apply_overrides(cls(), tomllib.loads(text), "")


def _apply_overrides(section: Any, overrides: Mapping[str, Any], prefix: str) -> Any:
    valid_names = {setting.name for setting in fields(section)}
    changes = {}
    for name, value in overrides.items():
        _require(name in valid_names, f"unknown setting {prefix}{name}")
        current = getattr(section, name)
        expected = (
            dict
            if is_dataclass(current)
            else list if isinstance(current, tuple) else type(current)
        )
        _require(
            current is None or type(value) is expected,
            f"{prefix}{name} must be of type {expected.__name__}",
        )
        changes[name] = (
            _apply_overrides(current, value, f"{prefix}{name}.")
            if is_dataclass(current)
            else _freeze(value)
        )
    return replace(section, **changes)


def _freeze(value: Any) -> Any:
    if isinstance(value, dict):
        return {name: _freeze(item) for name, item in value.items()}
    return tuple(value) if isinstance(value, list) else value
