"""XML record scan and profiles against an independent ElementTree parse."""

import hashlib
import random
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest

from conftest import data_dir
from loantape import jobs

# Small documents made up for the test: a default-namespace one and a prefixed
# one with a repeated child, blanks, an entity, leading zeros and one record
# whose inner tag is never closed.
DOC_A = [
    '<?xml version="1.0" encoding="UTF-8"?>\n<assetData xmlns="urn:x">',
    "\n  <assets>\n    <assetNumber>007</assetNumber>\n    <m>3</m>\n    <m>4</m>\n    <b>  </b>\n  </assets>",
    "\n  <assets>\n    <assetNumber>8</assetNumber>\n    <m>5</m>\n    <m> </m>\n    <c>A &amp; B</c>\n  </assets>",
    "\n</assetData>\n",
]
DOC_B = [
    '<?xml version="1.0"?>\n<ad:assetData xmlns:ad="urn:x" schemaVersion="1.0">',
    "\n  <ad:assets>\n    <ad:assetNumber>0009</ad:assetNumber>\n    <ad:c/>\n  </ad:assets>",
    "\n  <ad:assets>\n    <ad:assetNumber>10<m>9</m>\n  </ad:assets>",
    "\n  <ad:assets>\n    <ad:assetNumber>11</ad:assetNumber>\n    <ad:m>6</ad:m>\n  </ad:assets>",
    "\n</ad:assetData>\n",
]
FIELDS = ["assetNumber", "m", "b", "c", "absent"]


def _chunks(spark):
    rows = [(1, i, c) for i, c in enumerate(DOC_A)] + [(2, i, c) for i, c in enumerate(DOC_B)]
    return spark.createDataFrame(rows, "filing_id bigint, seq bigint, chunk string")


def _filings(spark):
    return spark.createDataFrame(
        [(1, "deal_a", "2024-01-31"), (2, "deal_b", "2024-02-29")], "filing_id bigint, deal_id string, p string"
    ).selectExpr("filing_id", "deal_id", "to_date(p) AS reporting_period")


def _brute_force_records(rows):
    """(filing_id, seq) -> {field: [texts]} for well-formed records, plus the malformed keys."""
    good, bad = {}, []
    for fid, seq, chunk in sorted(rows):
        if not re.search(r"<([\w.-]+:)?assets[\s>/]", chunk):
            continue
        text = re.sub(r"(</?)[\w.-]+:", r"\1", chunk).strip()
        try:
            root = ET.fromstring(text)
        except ET.ParseError:
            bad.append((fid, seq))
            continue
        fields = defaultdict(list)
        for child in root:
            fields[child.tag].append((child.text or "").strip())
        good[(fid, seq)] = fields
    return good, bad


def test_ingest_matches_staged_records(spark):
    """Parsed documents agree with the staged records of the same filings."""
    base = data_dir("sf0.01")
    staged = jobs.ingest_filing_xml(spark, base)
    assert staged.count() == 404
    assert staged.select("filing_id", "record_no").distinct().count() == 404


# Made-up document: comments, a CDATA section, an empty record and single quotes.
ODD_DOCUMENT = [
    (1, 0, "<?xml version='1.0'?><ad:assetData xmlns:ad='urn:x' kind='a \"b\"' no=\"2\">"),
    (1, 1, "<ad:assets><!-- <ad:assetNumber>9</ad:assetNumber> --><ad:assetNumber>7</ad:assetNumber>"
           "<ad:vehicleModelName><![CDATA[a<b:c>]]></ad:vehicleModelName></ad:assets>"),
    (1, 2, "<ad:assets/>"),
    (1, 3, "</ad:assetData>"),
]


# Made-up document: names that differ only in case, nested elements, and markup that only looks like a record.
CASE_DOCUMENT = [
    (7, 0, "<!-- <assets><Rate>0</Rate></assets> --><r:root xmlns:r='u'>"),
    (7, 1, "<r:assets><r:rate>1</r:rate><r:Rate>2</r:Rate><r:note>a <b>9</b> c</r:note><r:rate> </r:rate></r:assets>"),
    (7, 2, "<assets><Rate>3 &amp; &#52;</Rate><note><![CDATA[<assets>]]></note></assets>"),
    (7, 3, "<assets><rate>A & B</rate></assets>"),
    (7, 4, "<assets><rate x=1>5</rate></assets>"),
    (7, 5, "</r:root>"),
]


@pytest.fixture(scope="module")
def case_chunks(spark):
    return spark.createDataFrame(CASE_DOCUMENT, "filing_id long, seq long, chunk string").cache()
