"""Retention plans: phone masking, rule plans, chat requests, reply resolution and text repair.

The hosted text service is called outside the job: one job writes the request table, a later
job joins whatever replies came back and falls back to a rule plan for the rest. Plan text and
text repair are column expressions (``concat_ws``, ``regexp_replace``, array functions), so no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.text import decimal_text, percent_text, plain_number_text
from . import scoring
from .report import playbook_columns

# ---- wording of rule plans -------------------------------------------------------------------
UNKNOWN = "不详"
#: Steps for what is known of a customer; {} stands for the value that calls for the step.
STEP_EXPENSIVE = "月费{}元：核对近三个月用量，换到更省的套餐"
STEP_NEW = "入网仅{}个月：问清开通以来遇到的问题并逐条解决"
STEP_MONTHLY = "按月续约：说明年付能省多少，当场可改签"
STEP_FIBER = "光纤线路：远程测速，低于签约速率就派人检修"
STEP_PHONE = "联系电话{}：先发短信约定通话时间"
FOLLOW_UP = ["通话当天登记客户答复", "两周后复查是否仍有离网迹象"]


def mask_phone(phone: Column) -> Column:
    """First three characters, '****', last four; null stays null."""
    return F.when(phone.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(phone, 1, 3), F.lit("****"), F.substring(phone, -4, 4)))


def _filled(template: str, value: Column) -> Column:
    before, after = template.split("{}")
    return F.concat(F.lit(before), value, F.lit(after))


def _numbered(items: Column) -> Column:
    return F.transform(items, lambda item, i: F.concat((i + 1).cast("string"), F.lit(") "), item))


def rule_plan(rows: DataFrame) -> Column:
    """A plan text made from what is known of a customer, for those without a service reply.

    ``rows`` holds customerID, churn_proba, risk_level, the clean attributes (customerName, tenure,
    MonthlyCharges, Contract, InternetService, phone, churnReason) and ``summary``, the explanation
    that stands in for a missing churnReason.
    """
    def known(column: Column) -> Column:
        return F.coalesce(column, F.lit(UNKNOWN))

    tenure, monthly = F.col("tenure"), F.col("MonthlyCharges")
    months, money = plain_number_text(F.rint(tenure)), decimal_text(monthly, 2)
    tier = F.coalesce(scoring.tier_label(F.col("risk_level")), F.col("risk_level"))
    stated = F.when(F.length(F.trim("churnReason")) > 0, F.col("churnReason"))
    reasons = F.filter(
        F.transform(F.split(F.coalesce(stated, F.col("summary"), F.lit("")),
                            config.RULE_REASON_SEPARATOR), F.trim),
        lambda reason: reason != "")
    steps = F.array_compact(F.array(
        F.when(F.length("phone") > 0, _filled(STEP_PHONE, mask_phone(F.col("phone")))),
        F.when(tenure < 12, _filled(STEP_NEW, months)),
        F.when(monthly > 80, _filled(STEP_EXPENSIVE, money)),
        F.when(F.col("Contract") == "Month-to-month", F.lit(STEP_MONTHLY)),
        F.when(F.col("InternetService") == "Fiber optic", F.lit(STEP_FIBER)),
    ))
    head = F.array(
        F.concat(F.lit("留客计划："), known(F.col("customerName")), F.lit("，编号 "),
                 known(F.col(config.KEY))),
        F.concat(F.lit("风险："), known(tier), F.lit("，离网可能 "),
                 known(percent_text(F.col("churn_proba")))),
        F.concat(F.lit("现状：合同 "), known(F.col("Contract")), F.lit("，网络 "),
                 known(F.col("InternetService")), F.lit("，在网月数 "), known(months),
                 F.lit("，月费 "), known(money)),
    )
    sections = [
        ("离网原因", F.when(F.size(reasons) > 0, reasons).otherwise(F.array(F.lit(UNKNOWN)))),
        ("针对此客户", steps),
        ("本级别的做法", playbook_columns(F.col("risk_level"))["plan_actions"]),
        ("事后跟进", F.array(*map(F.lit, FOLLOW_UP))),
    ]
    return F.array_join(F.concat(head, *[
        F.when(F.size(items) > 0, F.concat(F.array(F.lit(f"[{title}]")), _numbered(items)))
        .otherwise(F.array().cast("array<string>")) for title, items in sections]), "\n")


# ---- chat requests ---------------------------------------------------------------------------


def plan_request_user_text(rows: DataFrame) -> Column:
    """The user message of a plan request: ID, probability, tier, the profile fields that are
    known, the numbered reasons and their summary. ``reasons`` is the explanation array."""
    tier = F.coalesce(scoring.tier_label(F.col("risk_level")), F.col("risk_level"))
    profile = F.concat_ws("；", *[
        F.concat(F.lit(config.FIELD_DISPLAY_NAMES[name] + "="),
                 plain_number_text(F.col(name)) if name in config.NUMERIC_FEATURES
                 else F.col(name))
        for name in config.REQUEST_PROFILE_FIELDS])
    return F.concat_ws(
        "\n",
        F.concat(F.lit("客户 "), F.col(config.KEY), F.lit("，离网可能 "),
                 percent_text(F.col("churn_proba")), F.lit("，"), tier),
        F.when(profile != "", F.concat(F.lit("资料："), profile)),
        F.lit("模型给出的原因，按影响排列："),
        F.array_join(_numbered(F.transform("reasons", lambda r: r["description"])), "\n"),
        F.col("summary"),
    )


def plan_requests(targets: DataFrame) -> DataFrame:
    """One chat request per target (rows carrying score, tier, clean profile and reasons)."""
    return targets.select(
        config.KEY, F.lit(config.REQUEST_MAX_TOKENS).cast("int").alias("max_tokens"),
        F.lit(config.REQUEST_TEMPERATURE).cast("double").alias("temperature"),
        F.lit(config.REQUEST_SYSTEM_PROMPT).alias("system"),
        plan_request_user_text(targets).alias("user"))


# ---- replies ---------------------------------------------------------------------------------

def usable_replies(responses: DataFrame) -> DataFrame:
    """Replies with status 200 whose body is one JSON value holding a non-empty string."""
    parsed = responses.where("status = 200").withColumn("reply", F.try_variant_get(
        F.try_parse_json("body"), "$.choices[0].message.content", "variant"))
    content = F.try_variant_get("reply", "$", "string")
    one_value = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    return parsed.where(one_value & (F.schema_of_variant("reply") == "STRING")).select(
        "response_id", config.KEY, "requested_at", content.alias("content")
    ).where(F.length("content") > 0)


def latest_usable_reply(responses: DataFrame) -> DataFrame:
    """Per customer the usable reply with the latest request time, ties to the larger id."""
    best = usable_replies(responses).groupBy(config.KEY).agg(
        F.max(F.struct("requested_at", "response_id", "content")).alias("b"))
    return best.select(config.KEY, F.col("b.response_id").alias("response_id"),
                       F.col("b.content").alias("content"))


def resolve_plans(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Per target: the repaired service reply, or the rule plan where there is none or nothing is
    left of it."""
    ids = targets.select(config.KEY)
    replies = latest_usable_reply(responses.join(ids, config.KEY, "left_semi")).select(
        config.KEY, "response_id", clean_completion(F.col("content")).alias("repaired")
    ).where("repaired <> ''")
    joined = targets.join(replies, config.KEY, "left")
    return joined.select(
        "*",
        F.when(F.col("response_id").isNotNull(), "service").otherwise("rule").alias("plan_source"),
        F.coalesce("repaired", rule_plan(joined)).alias("plan"),
    ).drop("repaired")


# ---- text repair -----------------------------------------------------------------------------

#: A number in groups of three digits, like 1 200 or 400 810 888. Two groups of three alone are
#: taken for a number and a stray one, which is how stray digits mostly look.
_NOT_GROUPED = r"(?!\d{1,2}(?:[ \t]\d{3})+[ \t]*$|\d{3}(?:[ \t]\d{3}){2,}[ \t]*$)"

#: What to repair within the lines of a generated text, and why.
_REPAIRS = [
    (r"\uFFFD", ""),  # bytes that could not be decoded
    (r"([\u4E00-\u9FFF])\1{3,}", "$1"),  # a character that got stuck
    (r"([\u4E00-\u9FFF]{2,6})\1+", "$1"),  # a word said twice
    (r"(\d%)\d+(?![\d.%])", "$1"),  # digits glued to a percentage
    # Short numbers that trail another one at the end of a line, unless all are groups of one number.
    (r"(?m)(?<![\d.])(?<!\d[ \t])" + _NOT_GROUPED + r"(\d+)(?:[ \t]+\d{1,3})+[ \t]*$", "$1"),
    (r"(?m)^[ \t]*(\d{1,2})[ \t]*[.、．)）][ \t]*(?!\d)", "$1. "),  # one style of list numbers
    (r"(?m)^[ \t]*([一二三四五六七八九十]{1,2})[ \t]*[、.．][ \t]*", "$1、"),  # and of headings
]
_NO_CONTENT = r"(?i)(user|assistant|system)[:：]?|`{3,}\w*|"


def clean_completion(text: Column) -> Column:
    """Repairs a generated plan text without joining its lines or changing other numbers.

    Lines that hold only a speaker's role or a code fence go, as do empty ones.
    """
    for pattern, repaired in _REPAIRS:
        text = F.regexp_replace(text, pattern, repaired)
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\R"),
                        lambda line: F.regexp_replace(line, r"(?U)^\s+|\s+$", ""))
    return F.array_join(F.filter(lines, lambda line: ~line.rlike(f"^(?:{_NO_CONTENT})$")), "\n")


def clean_display_text(text: Column) -> Column:
    """A repaired text as one line for a dashboard: no list marks, emphasis or model figures."""
    lines = F.transform(F.split(clean_completion(text), "\n"), lambda line: F.regexp_replace(
        line, r"^(?:\d{1,2}\. |[一二三四五六七八九十]{1,2}、|[-*#•]+ )|\*\*|（贡献度[^）]*）", ""))
    line = F.array_join(F.filter(lines, lambda line: line != ""), " ")
    return F.regexp_replace(F.regexp_replace(line, r"(?U)\s+", " "), "[，；、, ]+$", "")
