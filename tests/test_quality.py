"""Data-quality rules on small tables built here: passing, failing, all-NULL and empty."""

from h2olake.operators import quality
from h2olake.operators.quality import expect_between, expect_match_regex, expect_not_match_regex, expect_not_null


def by_rule(df):
    return {r["rule_no"]: r for r in df.collect()}


def test_between_skips_nulls_and_fails_without_raising(spark):
    df = spark.createDataFrame([(2015,), (2016,), (2025,), (None,)], "year int")
    r = by_rule(quality.validate(df, [expect_between(1, "year", 2016, 2025)]))[1]
    assert (r["element_count"], r["missing_count"], r["unexpected_count"]) == (4, 1, 1)
    assert round(r["unexpected_percent"], 2) == 33.33
    assert r["success"] is False


def test_not_null_counts_over_all_rows(spark):
    df = spark.createDataFrame([("a",), (None,), (None,), ("b",)], "c string")
    r = by_rule(quality.validate(df, [expect_not_null(2, "c")]))[2]
    assert (r["missing_count"], r["unexpected_count"], r["unexpected_percent"]) == (0, 2, 50.0)


def test_regex_rules_use_the_whole_value(spark):
    df = spark.createDataFrame([("33001",), ("2A004",), ("2a004",), ("0000-",), ("33001\n",), (None,), ("\t",), ("",)],
                               "c string")
    rules = [expect_match_regex(3, "c", r"^(?:\d{2}|2A|2B)\d{3}$"), expect_not_match_regex(5, "c", r"^\s*$")]
    out = by_rule(quality.validate(df, rules))
    assert (out[3]["missing_count"], out[3]["unexpected_count"]) == (1, 5)
    assert out[5]["unexpected_count"] == 2
    examples = {r["rule_no"]: r["examples"] for r in quality.unexpected_examples(df, rules).collect()}
    assert examples[5] == ["", "\t"]
    assert sorted(examples[3]) == sorted(["2a004", "0000-", "33001\n", "\t", ""])


def test_empty_and_all_null_tables(spark):
    empty = spark.createDataFrame([], "year int, name string")
    nulls = spark.createDataFrame([(None, None)] * 3, "year int, name string")
    rules = [expect_between(1, "year", 2016, 2025), expect_not_null(2, "name")]
    for df, expected_elements in ((empty, 0), (nulls, 3)):
        out = by_rule(quality.validate(df, rules))
        assert out[1]["element_count"] == expected_elements
        assert out[1]["unexpected_percent"] == 0.0 and out[1]["success"] is True
        assert out[2]["success"] is (expected_elements == 0)
    assert quality.unexpected_examples(nulls, rules).count() == 0


def test_examples_are_bounded(spark):
    df = spark.createDataFrame([(y,) for y in range(1900, 2000)], "year int")
    ex = quality.unexpected_examples(df, [expect_between(1, "year", 2016, 2025)]).collect()[0]
    assert ex["example_count"] == 20 and len(ex["examples"]) == 20


def test_summary_and_report(spark):
    df = spark.createDataFrame([(2015, "a"), (2020, None)], "year int, name string")
    results = quality.validate(df, [expect_between(1, "year", 2016, 2025, "warning"), expect_not_null(2, "name"),
                                    expect_not_null(3, "year")])
    s = quality.summarize(results).collect()[0]
    assert (s["success"], s["evaluated"], s["successful"], s["unsuccessful"]) == (False, 3, 1, 2)
    report = by_rule(quality.report(results))
    assert report[1]["status"] == "FAILED" and report[1]["severity"] == "warning"
    assert report[1]["unexpected_percent_text"] == "50.00"
    assert report[3]["suite_status"] == "FAILED" and report[3]["suite_percent_text"] == "33.3"


def test_suite_counts_come_from_one_scan(spark, scratch):
    path = f"{scratch}/one-scan"
    spark.createDataFrame([("33001", "A", 2020, 3, 0.5)],
                          "inseecommuneprinc string, nomcommuneprinc string, year int, total_samples long, "
                          "compliance_rate double").write.parquet(path)
    plan = quality.validate(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1


def test_rows_are_split_by_the_rules_they_break(spark):
    columns = "inseecommuneprinc string, nomcommuneprinc string, year int, total_samples long, compliance_rate double"
    df = spark.createDataFrame(
        [("33001", "A", 2020, 1, 0.5), (None, "B", 2015, 1, None), ("33X", " ", 2016, None, 1.5), ("2B004", None, None, 0, 0.0)], columns)
    rules = quality.broken_rules()
    assert [r[0] for r in df.select(rules).collect()] == [[], [1, 2, 6], [3, 5, 7, 8], [4]]
    details = by_rule(quality.with_details(quality.validate(df), df))
    assert len(details) == 8 and details[1]["examples"] == ["2015"] and details[1]["min_value"] == 2016.0
    assert details[3]["examples"] == ["33X"] and details[3]["regex"].startswith("^") and details[2]["examples"] is None


def test_published_and_held_back_rows_are_the_whole_summary(spark, odd_dir):
    from h2olake.plans import quality as jobs

    held_back = jobs.publish_validated_summary_job(spark, odd_dir).collect()
    published, rules = spark.table("gold.published_sample_summary"), by_rule(spark.table("gold.published_summary_rules"))
    assert published.count() + len(held_back) == rules[1]["element_count"]
    for n, rule in rules.items():
        assert sum(n in r["broken_rules"] for r in held_back) == rule["unexpected_count"]
    jobs.validate_sample_summary_job(spark, odd_dir)
    stored = by_rule(spark.table("gold.validation_results"))
    assert stored[3]["examples"] and stored[8]["max_value"] == 1.0
