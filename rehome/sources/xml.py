"""XML payloads: quarantine bad documents and shred good ones into rows.

Each document is parsed once, in Arrow batches, with the standard library's
strict parser. That pass reports what is wrong with a document (``null``,
``empty`` or ``malformed``) and returns its records. Element names match
exactly, letter case included, values stay the text that was written (``007``
stays ``007``), and missing children become NULL.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of XML whose records a Python worker holds at once; one document is never split.
PARSED_AT_ONCE = 2 ** 20


def parse_events(doc: str | None, target) -> str | None:
    """Parse ``doc`` into calls of ``target``'s ``start``, ``data`` and ``end``; what is wrong with it, if anything."""
    from xml.parsers import expat

    if doc is None:
        return "null"
    if doc == "":
        return "empty"
    # The text is already decoded; parse its UTF-8 bytes whatever encoding a declaration names.
    parser = expat.ParserCreate("UTF-8")
    parser.StartElementHandler, parser.EndElementHandler = target.start, target.end
    parser.CharacterDataHandler = target.data
    try:
        parser.Parse(doc.encode("utf-8", "surrogatepass"), True)
    except expat.ExpatError:
        return "malformed"
    return None


def parse_document(doc: str | None) -> tuple[str | None, Element | None]:
    """``(problem, root element)``; the problem is None for well-formed XML 1.0."""
    tree = TreeBuilder()
    problem = parse_events(doc, tree)
    return problem, None if problem else tree.close()


def _text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext())


def _child(parent: Element, name: str) -> Element | None:
    return next((child for child in parent if child.tag == name), None)


class RecordReader:
    """Picks the wanted fields out of XML while it is parsed.

    A record is an element at ``path``, which names the root first; a field is
    the text of the record's first child of that name. Nothing else
    is kept, so memory grows with the wanted text and not with the document's elements.
    """

    def __init__(self, path: list[str], fields: list[str]):
        self.path, self.fields = path, {name: at for at, name in enumerate(fields)}
        self.records: list[list[str | None]] = []
        self.depth = self.matched = 0  # open elements, and how many of them from the root on follow the path
        self.field: int | None = None
        self.text: list[str] = []

    def start(self, name: str, attributes: dict) -> None:
        on_path = self.matched == self.depth
        self.depth += 1
        if on_path and self.depth <= len(self.path) and name == self.path[self.depth - 1]:
            self.matched = self.depth
            if self.depth == len(self.path):
                self.records.append([None] * len(self.fields))
        elif on_path and self.depth == len(self.path) + 1 and name in self.fields:
            if self.records[-1][self.fields[name]] is None:
                self.field, self.text = self.fields[name], []

    def data(self, text: str) -> None:
        if self.field is not None:
            self.text.append(text)

    def end(self, name: str) -> None:
        if self.field is not None and self.depth == len(self.path) + 1:
            self.records[-1][self.field], self.field = "".join(self.text), None
        self.depth -= 1
        self.matched = min(self.matched, self.depth)


def read_records(doc: str | None, path: list[str], fields: list[str]) -> tuple[str | None, list[list[str | None]] | None]:
    """``(problem, records)``; a document with a problem has no records."""
    reader = RecordReader(path, fields)
    problem = parse_events(doc, reader)
    return problem, None if problem else reader.records


def parse_in_turns(docs: pd.Series, path: list[str], fields: list[str]) -> Iterator[pd.DataFrame]:
    """``problem`` and ``records`` of all documents in order, for about ``PARSED_AT_ONCE`` characters at a time.

    Parsed records take many times the memory of their XML.
    """
    turns = docs.map(lambda doc: len(doc or "")).cumsum() // PARSED_AT_ONCE
    for _, some in docs.groupby(turns):
        rows = []
        for doc in some:
            problem, records = read_records(doc, path, fields)
            rows.append((problem, None if problem else [{f"f{i}": v for i, v in enumerate(r)} for r in records]))
        yield pd.DataFrame(rows, columns=["problem", "records"])


def with_xml_records(df: DataFrame, column: str, path: list[str], fields: list[str]) -> DataFrame:
    """Add ``_problem`` and ``_records``, an array with a struct of strings for each element at ``path``.

    ``path`` names the root first, for example ``["AssessmentResult", "Results",
    "DetailResult"]``. A field holds the text of the record's first child of
    that name. Bad documents have no array; good ones without records have an
    empty one.
    """
    record = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(len(fields))])
    schema = T.StructType([T.StructField("problem", T.StringType()), T.StructField("records", T.ArrayType(record))])

    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            yield from parse_in_turns(docs, path, fields)

    parsed = df.withColumn("_parsed", F.pandas_udf(parse, schema)(column))
    return parsed.select(*df.columns, F.col("_parsed.problem").alias("_problem"),
                         F.col("_parsed.records").alias("_records"))


def shred_xml(df: DataFrame, column: str, path: list[str], fields: list[str], *, keep: list[str],
              pos_col: str = "pos", parsed: bool = False) -> DataFrame:
    """One row per record element at ``path`` with a column per child, in document order.

    Documents that are not well-formed, or whose root differs, give no rows.
    ``pos_col`` is the record's 1-based position in its document. ``keep``
    columns are carried. With ``parsed``, ``df`` comes from ``with_xml_records``
    for the same path and fields.
    """
    if not parsed:
        df = with_xml_records(df, column, path, fields)
    return (df.select(*keep, F.posexplode("_records").alias("_pos", "_rec"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias(pos_col),
                    *[F.col(f"_rec.f{i}").alias(name) for i, name in enumerate(fields)]))


def quarantine(df: DataFrame, column: str, keep: list[str], *, parsed: bool = False) -> DataFrame:
    """Rows whose document is NULL (``null``), ``''`` (``empty``) or not well-formed (``malformed``)."""
    if not parsed:
        df = with_xml_records(df, column, [""], [])
    return df.where(F.col("_problem").isNotNull()).select(*keep, F.col("_problem").alias("problem"))


def count_records() -> Column:
    """Aggregate over rows of ``with_xml_records``: the number of records in well-formed documents."""
    return F.sum(F.coalesce(F.size("_records"), F.lit(0)))


def parse_event_log(df: DataFrame, column: str, *, data_fields: dict[str, str], action_fields: dict[str, str],
                    utc_offset_minutes: int = 0, keep: list[str] | None = None, root: str = "event",
                    time_col: str = "event_time") -> DataFrame:
    """One row per well-formed event document: local event time plus the named data and action values.

    An event is ``<event timestamp=...>`` holding ``data`` and ``action``
    elements, each with a ``name`` attribute and a ``value`` child. Each
    requested field takes the value of the first element with that name,
    cast with ``try_cast`` to the given type (a missing element or a value
    that does not parse gives NULL). The UTC timestamp is shifted by
    ``utc_offset_minutes`` and carries no zone.
    """
    wanted = [("data", name, kind) for name, kind in data_fields.items()]
    wanted += [("action", name, kind) for name, kind in action_fields.items()]

    def parse(docs: pd.Series) -> pd.Series:
        rows = []
        for problem, event in map(parse_document, docs):
            if problem or event.tag != root:
                rows.append(None)
                continue
            named = [next((e for e in event if e.tag == tag and e.get("name") == name), None) for tag, name, _ in wanted]
            rows.append([event.get("timestamp"), *[None if e is None else _text(_child(e, "value")) for e in named]])
        return pd.Series(rows, dtype=object)

    keep = keep or []
    events = df.select(*keep, F.pandas_udf(parse, "array<string>")(column).alias("_e")).where(F.col("_e").isNotNull())
    utc = F.regexp_replace(F.get("_e", F.lit(0)), "Z$", "").try_cast("timestamp_ntz")
    shift = F.make_dt_interval(mins=F.lit(utc_offset_minutes))
    return events.select(*keep, (utc + shift).alias(time_col), *[
        F.get("_e", F.lit(i)).try_cast(kind).alias(name) for i, (_, name, kind) in enumerate(wanted, start=1)])


def read_xml_files(spark, paths: str | list[str], path: list[str], fields: list[str]) -> DataFrame:
    """Load XML files into one table: ``file``, ``pos`` and a column per child for each element at ``path``."""
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    return shred_xml(files, "value", path, fields, keep=["file"])


# Executors may not have this package installed; ship this module's code with
# the tasks that run it instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
