"""Tests for column expressions. All malformed lines are synthetic."""

import json
import random
import re
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df, collect_sorted, write_data_dir
from threadtrail.functions import fields, json_lines, links, text
from threadtrail.models.stance import ENGLISH, score_sentiment
from threadtrail.plans import archives, store


def evaluate(spark, expression, values):
    """Evaluate the expression with the values as string column ``x`` and map each value to its result."""
    df = make_df(spark, [(value,) for value in values], "x string")
    return dict(df.select("x", expression).collect())


def assert_evaluates_to(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


def test_whole_body_links(spark):
    matching = [
        "/r/Pics_1",
        "r/Pics_1",
        *(f"r/Pics_1{end}" for end in ["\n", "\r\n", " "]),
    ]
    non_matching = [
        "/r/pics/",
        "/R/pics",
        " r/pics",
        "r/pics ",
        "r/pics\n\n",
        "r/",
        "r/é",
        "a\nr/b",
        "",
    ]
    expected = (
        dict.fromkeys(matching, "Pics_1")
        | dict.fromkeys(non_matching, "")
        | {None: None}
    )
    assert_evaluates_to(spark, links.WHOLE_BODY.first("x"), expected)


def test_mentions(spark):
    all_mentions = {
        "try /r/b, r/a or r/b/": ["b", "a"],
        "color/size": [],
        "r/r/x ér/y": ["r", "y"],
    }
    assert_evaluates_to(spark, links.MENTION.every("x"), all_mentions | {None: None})
    assert_evaluates_to(
        spark, links.MENTION.first("x"), {"/R/a r/B": "B", "no": "", None: None}
    )
    assert_evaluates_to(
        spark, links.MENTION_ANY_CASE.first("x"), {"/R/Ab r/c": "ab", "oR/x": ""}
    )


def test_custom_link_rule(spark):
    rule = links.LinkRule(r"(c|community):(\w+)", group=2)
    assert_evaluates_to(spark, rule.first("x"), {"see c:maps": "maps", "r/maps": ""})


def test_valid_names(spark):
    invalid = dict.fromkeys([None, "", "pics\n", "a b", "../a", "a-b", "é", "٣"], False)
    assert_evaluates_to(spark, links.is_valid_name("x"), invalid | {"Pics_007": True})


def test_parent_prefixes_are_literal_and_leading(spark):
    stripped_ids = {
        "t1_t3abc": "t3abc",
        "t1_xt1_y": "xt1_y",
        "t1_t1_a": "t1_a",
        "t3_p": "t3_p",
        "t1_": "",
    }
    assert_evaluates_to(spark, fields.strip_comment_prefix("x"), stripped_ids)
    invalid_ids = dict.fromkeys([None, "", "t3abc", "T1_a", " t1_a", "t5_a"], False)
    assert_evaluates_to(
        spark,
        fields.is_comment_or_post_id("x"),
        invalid_ids | {"t1_a": True, "t3_a": True},
    )


def test_months_are_utc(spark):
    invalid = dict.fromkeys([None, "", "soon", "1.0", "-1", "1\n", "12345678901"])
    valid = {"1291161599": "2010-11", "1291161600": "2010-12", "0": "1970-01"}
    assert_evaluates_to(
        spark, fields.utc_month(fields.epoch_seconds("x")), valid | invalid
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    schema = StructType.fromDDL("a string, n int, b boolean")
    expected = {
        '{"n": "20", "b": "yes", "a": false}': ("false", None, None),
        '{"n": 1.0, "a": 1293862876.0, "b": true}': ("1293862876.0", None, True),
        '{"n": 99999999999, "a": "say \\"a\\": 1.50"}': ('say "a": 1.50', None, None),
        ' {"x": {"n": 1}, "n": {"b": true}, "a": [1]} ': ("[1]", None, None),
        "{}": (None, None, None),
    }
    assert_evaluates_to(spark, json_lines.parse_object("x", schema), expected)


def test_is_object_requires_a_single_valid_json_object(spark):
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '[{"a":1}]',
        '{"a":1',
        "{'a':1}",
    ]
    invalid += [
        '{"a":NaN}',
        '{"a":"\\q"}',
        '{"a":01.5}',
        '{"a":1,}',
        "null",
        '""',
        "5",
        "",
    ]
    assert_evaluates_to(
        spark,
        json_lines.is_object("x"),
        dict.fromkeys(invalid, False) | {'{"a":1}': True},
    )


def test_unmatched_closing_bracket_is_malformed_and_numeric_literals_are_preserved(
    spark, tmp_path
):
    malformed = [
        '{"id":"a","parent_id":"t3_p"},{"id":"b"}]',
        '{"id":"c","parent_id":"t3_p"},null] junk',
    ]
    bodies = ["-0", "[1e2,-0.10]", '{"at":1293862876.5}', '{"id":1.5}']
    lines = malformed + [
        f'{{"id":"d","parent_id":"t3_p","score":-0,"body":{body}}}' for body in bodies
    ]
    archive_rows = [
        (line_id, "RC_2006-01.bz2", line) for line_id, line in enumerate(lines)
    ]
    data_dir = write_data_dir(
        tmp_path, archive_lines=archive_rows, stored_groups=[("key", "\n".join(lines))]
    )

    ingested = collect_sorted(
        archives.ingest_monthly_archives(spark, data_dir), "body", "score"
    )
    assert ingested == [(body, 0) for body in bodies] + [(None, None)] * 2
    quarantined = collect_sorted(
        archives.quarantine_archive_lines(spark, data_dir), "line_id", "reason"
    )
    assert quarantined == [(0, "malformed"), (1, "malformed")]
    unpacked = collect_sorted(
        store.unpack_stored_groups(spark, data_dir), "body", "score"
    )
    assert unpacked == [(body, "-0") for body in bodies]


class RawNumber(NamedTuple):
    text: str


def reference_parse_json(line):
    """Parse a JSON line, preserving numeric literals as text. Return None if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            line,
            parse_float=RawNumber,
            parse_int=RawNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def test_parsing_fuzzed_lines_matches_python_json(spark):
    rng = random.Random(7)
    values = [
        '"x"',
        '"q\\"1.5\\u00e9"',
        "-0",
        "12",
        "1.50",
        "1E3",
        "true",
        "null",
        '{"a":2.0}',
        "[-0, {}]",
    ]

    def generate_fuzzed_line():
        """Generate a JSON object string with up to two random mutations."""
        text = (
            "{"
            + ",".join(f'"{key}": {rng.choice(values)}' for key in rng.sample("anx", 3))
            + "}"
        )
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(text) + 1)
            token = rng.choice([*'{}[],:"\\.-e0 \t', "", "},{", "}]"])
            text = text[:start] + token + text[start + rng.randrange(2) :]
        return text

    lines = list({generate_fuzzed_line() for _ in range(6000)})
    parsed = evaluate(
        spark,
        json_lines.parse_object("x", StructType.fromDDL("a string, n int")),
        lines,
    )
    for line in lines:
        expected = reference_parse_json(line)
        assert (parsed[line] is not None) == isinstance(expected, dict), line
        if parsed[line] is not None:
            a, n = expected.get("a"), expected.get("n")
            is_text = a is None or isinstance(a, str)
            assert (
                parsed[line].a if is_text else reference_parse_json(parsed[line].a)
            ) == a, line
            is_integer = isinstance(n, RawNumber) and re.fullmatch(r"-?\d+", n.text)
            assert parsed[line].n == (int(n.text) if is_integer else None), line


def test_json_types_are_inferred_from_literal_syntax(spark):
    literal_types = {
        '"20"': "string",
        '"\\": {"': "string",
        "9" * 50: "integer",
        "-0": "integer",
    }
    literal_types |= {
        "1.0": "number",
        "1e2": "number",
        "true": "boolean",
        "null": "null",
    }
    literal_types |= {'{"b": ""}': "object", '["b"]': "array"}
    expected = {
        f'{{"a" : {value}}}': [("a", json_type)]
        for value, json_type in literal_types.items()
    }
    assert_evaluates_to(spark, json_lines.field_types("x"), expected)


def test_json_lines_use_minimal_escaping(spark):
    body = 'a/é\U0001f600 \x7f"\\\n\t\x1f'
    serialized = evaluate(spark, json_lines.to_json_line("x"), [body, None, ""])
    assert serialized[body] == '{"x":"a/é\U0001f600 \x7f\\"\\\\\\n\\t\\u001F"}'
    assert json.loads(serialized[body]) == {"x": body}
    assert (serialized[None], serialized[""]) == ("{}", '{"x":""}')


def reference_wrap(body, width):
    rest, lines = re.sub(r"[\t-\r]", " ", body).strip(" "), []
    while rest:
        breaks = [
            n
            for n in range(1, min(width, len(rest)) + 1)
            if rest[n : n + 1] in ("", " ")
        ]
        length = max(breaks, default=width)
        lines.append(rest[:length])
        rest = rest[length:].lstrip(" ")
    return "\n".join(lines)


def test_wrap_matches_reference_on_random_text(spark):
    rng = random.Random(3)
    bodies = [
        "".join(rng.choices("abc$\\-   \t\n", k=rng.randrange(40))) for _ in range(500)
    ]
    expected = {body: reference_wrap(body, 5) for body in bodies}
    assert_evaluates_to(spark, text.wrap(F.col("x"), 5), expected)


def test_labels_are_wrapped_before_they_are_sanitized(spark):
    rows = [('é"bo', -2, "!" * 58 + "é (a_b): [c/d]+."), (None, None, None)]
    labels = make_df(spark, rows, "author string, score int, body string").select(
        text.comment_label()
    )
    assert [label for (label,) in labels.collect()] == [
        '"bo\n-2\n\n(a_b): [c/d]+.',
        "\n\n",
    ]


def test_dot_strings(spark):
    assert_evaluates_to(spark, text.dot_string("x"), {'a"b\\': '"a\\"b\\\\"', "": '""'})


def test_terms_are_ascii_letter_sequences(spark):
    assert_evaluates_to(
        spark,
        text.terms("x"),
        {"The cat's ox2pen Kelvin": ["the", "cat", "pen", "elvin"]},
    )


def test_sentiment_scores(spark):
    scores = {
        "GREAT place": 1,
        "not very good": -1,
        "never boring": 1,
        "fun but toxic": 0,
    }
    assert_evaluates_to(
        spark,
        score_sentiment(ENGLISH.signs(F.col("x"))),
        scores | {"goodness": None, None: None},
    )
