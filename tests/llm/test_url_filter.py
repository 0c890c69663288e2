"""Test URL rules on hand-written cases and the model on held-out URLs. All URLs are synthetic."""

from collections import Counter

from curbline.llm import UrlRule, fit_url_model, judge_urls
from tests.compare import bag, physical_plan

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "a.example.org", "/es/ok"),
    UrlRule("allow", "b.test", "/"),
    UrlRule("block", "test", "/xy"),
]
LONG_PATH = "/es/" + "x" * 100_000
CASES = [
    (
        "http://Example.ORG/es/1?q=/a#b",
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://a.example.org/es/ok/2",
        "a.example.org",
        "/es/ok/2",
        "a.example.org/es/ok",
        "allow",
    ),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://b.test/xyz", "b.test", "/xyz", "test/xy", "block"),
    ("x://É.Net/a\n://b#c", "É.net", "/a\n://b", None, "allow"),
    (
        f"://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(frame):
    schema = "url string, host int, rule int, Verdict int, other int"
    pages_df = frame([(case[0], 1, 2, 3, 4) for case in CASES], schema)
    model = fit_url_model(frame([], LABELLED_URLS_SCHEMA))
    result_df = judge_urls(pages_df, model, RULES)
    assert bag(result_df, "url", "host", "path", "rule", "verdict") == Counter(CASES)
    assert bag(result_df, "other") == {(4,): len(CASES)}
    assert not bag(judge_urls(frame([], schema), model, RULES), "verdict")


def test_model_classifies_held_out_urls_without_udf_or_shuffle(frame, draw):
    def make_example(blocked):
        name = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        word = draw.choice(["jackpot", "pillz"] if blocked else ["library", "garden"])
        return (
            draw.choice([f"http://{name}{word}.test/", f"http://{name}.test/{word}"]),
            blocked,
        )

    examples = [make_example(n % 3 == 0) for n in range(300)]
    model = fit_url_model(
        frame([*examples[:200] * 2, (None, True), ("x", None)], LABELLED_URLS_SCHEMA)
    )
    result_df = judge_urls(
        frame(examples[200:], LABELLED_URLS_SCHEMA).checkpoint(), model
    )
    confusion_matrix = bag(result_df, "blocked", "verdict")
    assert confusion_matrix[True, "block"] + confusion_matrix[False, "allow"] >= 97
    assert not any(
        node in physical_plan(result_df) for node in ("Exchange", "Python", "UDF")
    )


def test_single_class_training_data_yields_constant_model(frame):
    model = fit_url_model(frame([("http://a.test/", True)], LABELLED_URLS_SCHEMA))
    assert bag(
        judge_urls(frame([("http://b.org/",)], "url string"), model), "verdict"
    ) == {("block",): 1}


def test_rule_host_is_case_insensitive(frame):
    pages_df = frame([("http://www.example.org/Docs",)], "url string")
    rules = [UrlRule("block", "Example.ORG", "/Docs")]
    result_df = judge_urls(
        pages_df, fit_url_model(frame([], LABELLED_URLS_SCHEMA)), rules
    )
    assert bag(result_df, "rule", "verdict") == {("example.org/Docs", "block"): 1}
