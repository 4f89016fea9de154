"""Phone masking, text repair, reply resolution and rule plans."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from retainly import config
from retainly.operators import retention


def _texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_mask_phone(spark):
    df = _texts(spark, ["10000001234", "+86 13800001111", "138-0000-2222", None])
    got = [r[0] for r in df.select(retention.mask_phone(F.col("t"))).collect()]
    assert got == ["100****1234", "+86****1111", "138****2222", None]


def test_clean_completion_repairs_noise_and_keeps_content(spark):
    # Made-up reply texts for the test, shaped like noisy generated plans.
    cases = {
        "月租优惠 15%20": "月租优惠 15%",
        "好好好好服务": "好服务",
        "assistant\n2、挽留措施\nuser": "2. 挽留措施",
        "```json\n针对针对客户\n```": "针对客户",
        "赠送积分 500 300": "赠送积分 500",
        "满意度 4 5 6": "满意度 4",
        "赠送积分 500\n3. 优先级：高": "赠送积分 500\n3. 优先级：高",
        "请拨打 10086": "请拨打 10086",
        "客服热线 400 810 888": "客服热线 400 810 888",
        "每年节省 1 200": "每年节省 1 200",
        "折扣 20%-30%": "折扣 20%-30%",
        "1.1.1.1 版本说明": "1.1.1.1 版本说明",
        " \n```\nuser": "",
    }
    got = [r[0] for r in _texts(spark, [*cases]).select(
        retention.clean_completion(F.col("t"))).collect()]
    assert got == [*cases.values()]


def test_clean_display_text_is_one_line_with_its_meaning(spark):
    cases = {
        "Month-to-month": "Month-to-month",
        "no internet": "no internet",
        "折扣 20%-30%": "折扣 20%-30%",
        "1. **重点** 关注账单\n2. 回访，，": "重点 关注账单 回访",
        "客户客户流失（贡献度: 0.12）原因": "客户流失原因",
        None: "",
    }
    got = [r[0] for r in _texts(spark, [*cases]).select(
        retention.clean_display_text(F.col("t"))).collect()]
    assert got == [*cases.values()]


def test_only_strict_json_with_a_string_is_usable(spark):
    # Made-up reply bodies for the test.
    good = '{"choices": [{"message": {"content": "a"}}]}'
    bodies = [good, good + " x", good.replace('"', "'"), good.replace('"a"', "5"),
              good.replace('"a"', "{}"), good.replace('"a"', '""'), good[:-3], None]
    rows = [(i, "c", dt.datetime(2024, 4, 6), 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id long, customerID string, requested_at timestamp, "
                                     "status int, body string")
    assert [r["response_id"] for r in retention.usable_replies(df).collect()] == [0]


def _targets(spark):
    rows = [("c1", 0.9, "HIGH", "价格高；服务差", "张三", 3.0, 95.5, "Month-to-month", "Fiber optic", "13800001111", None),
            ("c2", 0.8, "HIGH", None, None, None, None, None, None, None, "摘要"),
            ("c3", 0.7, "HIGH", "x", None, 30.0, 20.0, "Two year", "DSL", None, None),
            ("c4", 0.6, "HIGH", "y", None, 30.0, 20.0, "Two year", "DSL", None, None)]
    return spark.createDataFrame(rows, "customerID string, churn_proba double, risk_level string, "
                                       "churnReason string, customerName string, tenure double, "
                                       "MonthlyCharges double, Contract string, "
                                       "InternetService string, phone string, summary string")


def _responses(spark):
    # Made-up service replies for the test: one valid (two tries), one error, one truncated.
    def body(text):
        return json.dumps({"choices": [{"message": {"role": "assistant", "content": text}}]})

    rows = [(1, "c1", dt.datetime(2024, 4, 6), 200, body("旧方案")),
            (2, "c1", dt.datetime(2024, 4, 7), 200, body("1. 核心原因：价格")),
            (3, "c1", dt.datetime(2024, 4, 8), 500, '{"error": "server"}'),
            (4, "c2", dt.datetime(2024, 4, 6), 429, '{"error": "rate"}'),
            (5, "c3", dt.datetime(2024, 4, 6), 200, body("方案")[:-5]),
            (6, "c3", dt.datetime(2024, 4, 7), None, None),
            (7, "zz", dt.datetime(2024, 4, 7), 200, body("不是目标"))]
    return spark.createDataFrame(rows, "response_id long, customerID string, requested_at timestamp, "
                                       "status int, body string")


def test_resolve_plans_sources_and_fallback(spark):
    out = {r["customerID"]: r for r in
           retention.resolve_plans(_targets(spark), _responses(spark)).collect()}
    assert set(out) == {"c1", "c2", "c3", "c4"}
    assert out["c1"]["plan_source"] == "service" and out["c1"]["response_id"] == 2
    assert out["c1"]["plan"] == "1. 核心原因：价格"
    for k in ("c2", "c3", "c4"):
        assert out[k]["plan_source"] == "rule" and out[k]["response_id"] is None
        assert out[k]["plan"]
    assert "1) 摘要" in out["c2"]["plan"]


def test_rule_plan_content(spark):
    plans = {r["customerID"]: r[1] for r in _targets(spark).select(
        "customerID", retention.rule_plan(_targets(spark)).alias("p")).collect()}
    p1 = plans["c1"]
    assert "张三" in p1 and "c1" in p1 and "[高风险]" in p1 and "90.0%" in p1
    assert "1) 价格高" in p1 and "2) 服务差" in p1
    assert "138****1111" in p1 and "95.50元" in p1
    for action in config.PLAYBOOKS["HIGH"][:4]:
        assert action in p1
    assert config.PLAYBOOKS["HIGH"][4] not in p1
    assert "联系电话" not in plans["c3"] and "[针对此客户]" not in plans["c3"]


def test_plan_requests_table(spark):
    targets = _targets(spark).withColumn("reasons", F.array(*[
        F.struct(F.lit(f"原因{i}").alias("description"), F.lit(0.01 * i).alias("contribution"))
        for i in range(1, 6)]))
    for c in ("PaymentMethod", "OnlineSecurity", "TechSupport"):
        targets = targets.withColumn(c, F.lit(None).cast("string"))
    req = {r["customerID"]: r for r in retention.plan_requests(targets).collect()}
    assert len(req) == 4 and req["c1"]["max_tokens"] == 800 and req["c1"]["temperature"] == 0.7
    assert "客户 c1，" in req["c1"]["user"] and "90.0%" in req["c1"]["user"]
    assert "5) 原因5" in req["c1"]["user"]
    assert "合同类型=Month-to-month" in req["c1"]["user"]
    assert "资料：" not in req["c2"]["user"]
