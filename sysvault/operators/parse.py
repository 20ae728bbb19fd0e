"""Line parsing: RFC 5424, RFC 3164 and PRI decoding, as native Spark expressions.

Every operator here is a narrow projection over a `lines` frame
(file_path, line_no, line): no shuffle, no Python, inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.priority import MAX_PRI, facility_name, severity_name
from ..functions.text import clean_line, file_year
from ..functions.timestamps import MONTHS, month_number, rfc5424_offset, rfc5424_wall_time, wall_time

# Leading `<PRI>`.
PRI_PREFIX = r"^<(\d{1,3})>"

# RFC 5424 header up to and including structured data; group 1 is SD.
# SD is `-` or bracketed elements in which a backslash escapes the next character.
RFC5424_HEADER = (
    r"(?s)^<\d{1,3}>1 [^ ]+ [^ ]+ [^ ]+ [^ ]+ [^ ]+ "
    r"(-|(?:\[(?:[^\]\\]|\\.)*+\])++)(?: |\z)"
)

# Structured data: the text within an element's brackets, one ` NAME="VALUE"` of it, and the form of a sound element.
SD_ELEMENT = r"(?s)\[((?:[^\]\\]|\\.)*+)\]"
SD_PARAM = r'(?s) [^ ="]++="(?:[^"\\]|\\.)*+"'
SD_FORM = rf'^[^ ="]++(?:{SD_PARAM})*+\z'

# RFC 3164: <PRI>Mmm d hh:mm:ss HOST TAG[PID]: MSG (the [PID] part optional).
# No field before MSG may hold U+0000, which separates the groups below.
RFC3164_LINE = (
    r"(?s)^<(\d{1,3})>(" + "|".join(MONTHS) + r") {1,2}(\d{1,2}) (\d{2}):(\d{2}):(\d{2}) "
    r"([^ \x00]+) ([^\[:\x00]+)(\[[^\]\x00]*\])?: ?(.*)\z"
)
_SEP = "\u0000"
_RFC3164_GROUPS = _SEP.join(f"${i}" for i in range(1, 11))

PARSED_COLUMNS = [
    "file_path", "line_no", "pri", "facility", "severity", "local_ts", "offset_min",
    "host", "app", "proc_id_raw", "msg_id_raw", "msg", "payload_type",
]


def _nil(c: Column) -> Column:
    return F.when(c != "-", c)


def _pri(line: Column) -> Column:
    return F.when(line.rlike(PRI_PREFIX), F.substring_index(F.substring(line, 2, 4), ">", 1)).try_cast("int")


def _matched(lines: DataFrame) -> DataFrame:
    """Run each pattern once per line; later steps only index into the results.

    Adds pri, sd (RFC 5424 structured data, '' when the line is not RFC 5424),
    parts (the RFC 5424 header fields, the last with all that follows them; NULL for other
    lines), g (the RFC 3164 groups, NULL when the line is neither), numbers (those of its
    time: day, hour, minute, second) and written (the wall time of an RFC 5424 line).

    The higher-order function behind numbers ends one piece of generated code, so matching and the fields
    are compiled apart. As one method they exceed the 8,000 bytes that the JVM compiles and run interpreted.
    """
    line = F.col("line")
    step1 = lines.withColumn("pri", _pri(line)).withColumn(
        "sd", F.when(line.startswith("<"), F.regexp_extract(line, RFC5424_HEADER, 1)).otherwise("")
    )
    is_a = (F.col("sd") != "") & (F.col("pri") <= MAX_PRI)
    groups = F.when(~is_a & (F.col("pri") <= MAX_PRI), F.regexp_replace(line, RFC3164_LINE, _RFC3164_GROUPS))
    step2 = step1.withColumn("is_a", is_a).withColumn("groups", groups)
    step2 = step2.withColumn("is_b", ~F.col("groups").startswith("<"))  # a line that does not match stays as it is
    step3 = step2.withColumn("parts", F.when(F.col("is_a"), F.split(line, " ", 7))).withColumn(
        "g", F.when(F.col("is_b"), F.split("groups", _SEP, 10))
    )
    step4 = step3.withColumn("numbers", F.transform(F.slice("g", 3, 4), lambda digits: digits.cast("int")))
    return step4.withColumn("written", rfc5424_wall_time(F.get("parts", 1)))


def _fields(default_year: int) -> dict[str, dict[str, Column]]:
    parts = F.col("parts")
    a = {
        "local_ts": F.col("written"),
        "offset_min": F.when(F.col("written").isNotNull(), rfc5424_offset(F.get(parts, 1))),
        "host": _nil(F.get(parts, 2)),
        "app": _nil(F.get(parts, 3)),
        "proc_id_raw": _nil(F.get(parts, 4)),
        "msg_id_raw": _nil(F.get(parts, 5)),
        "msg": F.substring(F.get(parts, 6), F.length("sd") + 2, 1 << 30),
    }
    g = F.col("g")
    pid = F.get(g, 8)
    b = {
        "local_ts": wall_time(
            file_year(F.col("file_path"), default_year), month_number(F.get(g, 1)),
            *[F.get("numbers", i) for i in range(4)],
        ),
        "offset_min": F.lit(0),
        "host": F.get(g, 6),
        "app": F.get(g, 7),
        "proc_id_raw": F.when(pid != "", F.substring(pid, F.lit(2), F.length(pid) - 2)),
        "msg_id_raw": F.lit(None).cast("string"),
        "msg": F.get(g, 9),
    }
    return {"a": a, "b": b}


_FIELD_NAMES = ["local_ts", "offset_min", "host", "app", "proc_id_raw", "msg_id_raw", "msg"]


def _project(m: DataFrame, names: dict[str, Column]) -> DataFrame:
    return m.select(
        "file_path", "line_no", "pri",
        *[names[n].alias(n) for n in _FIELD_NAMES],
    ).withColumn("offset_min", F.col("offset_min").cast("int"))


def _cleaned(lines: DataFrame) -> DataFrame:
    return lines.select("file_path", "line_no", clean_line(F.col("line")).alias("line"))


def parse_rfc5424(lines: DataFrame) -> DataFrame:
    """Header fields and message of RFC 5424 lines, timestamp kept as written with its offset.

    Lines that are not RFC 5424 are absent.
    """
    m = _matched(_cleaned(lines)).where(F.col("is_a"))
    return _project(m, _fields(2025)["a"])


def structured_data_values(lines: DataFrame) -> DataFrame:
    """The structured data of RFC 5424 lines, one row per parameter of an element.

    element and param are 1-based positions. An element without parameters gives one row with
    param 0; one that breaks the form `[ID NAME="VALUE" ...]` gives none but keeps its position.
    A backslash before `"`, `\\` or `]` is dropped from the value, any other stays.
    """
    m = _matched(_cleaned(lines)).where(F.col("is_a") & (F.col("sd") != "-"))
    found = m.select("file_path", "line_no", F.posexplode(F.regexp_extract_all("sd", F.lit(SD_ELEMENT))).alias("_e", "_element"))
    found = found.where(F.col("_element").rlike(SD_FORM))
    params = F.regexp_extract_all("_element", F.lit(SD_PARAM), F.lit(0))
    each = found.select("*", F.posexplode_outer(params).alias("_p", "_param"))
    name = F.substring_index("_param", "=", 1)
    value = F.substring(F.col("_param"), F.length(name) + 3, F.length("_param") - F.length(name) - 3)
    return each.select(
        "file_path", "line_no", (F.col("_e") + 1).alias("element"), F.coalesce(F.col("_p") + 1, F.lit(0)).alias("param"),
        F.substring_index("_element", " ", 1).alias("sd_id"), F.ltrim(name).alias("name"),
        F.regexp_replace(value, r'\\(["\\\]])', "$1").alias("value"),
    )


def parse_rfc3164(lines: DataFrame, default_year: int = 2025) -> DataFrame:
    """Header fields and message of year-less RFC 3164 lines.

    The year comes from the file name `syslog_YYYY_MM_dd`; the offset is 0.
    Lines that start like RFC 5424 (`<PRI>1 `) are left to that parser.
    """
    m = _matched(_cleaned(lines)).where(F.col("is_b") & ~F.col("line").rlike(r"^<\d{1,3}>1 "))
    return _project(m, _fields(default_year)["b"])


def decode_priority(lines: DataFrame) -> DataFrame:
    """PRI of lines that open with `<digits>`, with facility and severity names."""
    c = _cleaned(lines).withColumn("pri", _pri(F.col("line")))
    return c.where(F.col("line").rlike(PRI_PREFIX)).select(
        "file_path", "line_no", "pri",
        facility_name(F.col("pri")).alias("facility"), severity_name(F.col("pri")).alias("severity"),
    )


def parse_messages(lines: DataFrame, default_year: int = 2025) -> DataFrame:
    """Every line parsed as RFC 5424, else RFC 3164, else `unknown`; one row per line.

    Unknown lines keep the whole line as msg and NULL in every other field.
    """
    m = _matched(_cleaned(lines))
    f = _fields(default_year)
    is_a, is_b = F.col("is_a"), F.col("is_b")

    def pick(name: str) -> Column:
        return F.when(is_a, f["a"][name]).when(is_b, f["b"][name])

    known, pri = is_a | is_b, F.col("pri")
    return m.select(
        "file_path", "line_no",
        F.when(known, pri).alias("pri"),
        F.when(known, facility_name(pri)).alias("facility"),
        F.when(known, severity_name(pri)).alias("severity"),
        pick("local_ts").alias("local_ts"),
        pick("offset_min").cast("int").alias("offset_min"),
        pick("host").alias("host"),
        pick("app").alias("app"),
        pick("proc_id_raw").alias("proc_id_raw"),
        pick("msg_id_raw").alias("msg_id_raw"),
        F.when(is_a, f["a"]["msg"]).when(is_b, f["b"]["msg"]).otherwise(F.col("line")).alias("msg"),
        F.when(is_a, "rfc5424").when(is_b, "rfc3164").otherwise("unknown").alias("payload_type"),
    )
