"""Column roles of the subscriber table and the rule configuration of the retention jobs.

Everything the jobs treat as business wording or thresholds lives here, so that a team can
swap language or bands without touching the operators.
"""

from __future__ import annotations

KEY = "customerID"
LABEL = "Churn"

# The 19 model features, in the standard order used by every feature vector.
FEATURES = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling",
    "PaymentMethod", "MonthlyCharges", "TotalCharges",
]
NUMERIC_FEATURES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
TEXT_FEATURES = [c for c in FEATURES if c not in NUMERIC_FEATURES]
BINARY_FEATURES = ["gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling"]
ORDINAL_FEATURES = [
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaymentMethod",
]
SCALED_FEATURES = ["tenure", "MonthlyCharges", "TotalCharges"]

# Contact and free-text columns carried beside the features, never used as features.
PASSENGERS = ["customerName", "phone", "email", "province", "city", "district", "address",
              "churnReason"]
REMARK = "remark"
SOURCE = "_source"

STANDARD_COLUMNS = [KEY] + FEATURES + [LABEL] + PASSENGERS
SNAPSHOT_COLUMNS = STANDARD_COLUMNS + [REMARK, SOURCE]
MODEL_COLUMNS = [KEY] + FEATURES + [LABEL]

# Cell texts that mean "missing" in delivered extracts (the usual CSV reader defaults).
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Label texts counted as churned.
POSITIVE_LABELS = ["yes", "1", "true"]

# Encodings tried in order when decoding a delivered header line.
ENCODINGS = ["utf-8", "gbk", "utf-8-sig", "latin-1"]

# Risk tiers: lower bounds on the churn probability, checked from the top.
TIER_BOUNDS = [("HIGH", 0.55), ("MEDIUM", 0.30)]
TIERS = ["HIGH", "MEDIUM", "LOW"]
TIER_LABELS = {"HIGH": "[高风险]", "MEDIUM": "[中风险]", "LOW": "[低风险]"}

# Ordered retention actions per tier; an unknown tier uses MEDIUM's.
PLAYBOOKS = {
    "HIGH": [
        "专人当天回电，先听客户说明不满",
        "给出八折至七折的个人报价",
        "附加服务升级，三个月内不收费",
        "补发一笔忠诚积分",
        "由部门主管再致电一次确认结果",
    ],
    "MEDIUM": [
        "按客户用量发送一次定向活动",
        "改签年付合同，减免一成至一成半",
        "每季寄送用量小结",
        "介绍积分计划并代为开通",
    ],
    "LOW": [
        "按正常节奏保持联系",
        "每年做一次满意度问卷",
        "有新产品时告知",
    ],
}
DEFAULT_PLAYBOOK_TIER = "MEDIUM"

# Monthly spend bands: (lower bound, exclusive) → weight; below all bands the weight is 1.0.
SPEND_WEIGHTS = [(100.0, 1.3), (70.0, 1.2), (50.0, 1.1)]

# Reason keywords and the bonus each adds once to the reason weight, in summation order.
REASON_KEYWORDS = [
    ("合同到期未续约", 0.15),
    ("年付合同即将到期", 0.12),
    ("月租费用过高", 0.10),
    ("月租费用偏高", 0.10),
    ("流失概率极高", 0.10),
    ("需立即挽留", 0.10),
    ("网络质量不稳定", 0.08),
    ("光纤用户对网络质量要求高", 0.05),
    ("缺少技术支持服务", 0.05),
    ("无网络服务", 0.05),
    ("增值业务少", 0.05),
    ("在网时间较短", 0.05),
    ("电子支票支付", 0.05),
    ("账单拖欠", 0.05),
    ("邮寄支票支付", 0.03),
    ("月付合同", 0.05),
]

# Phrases of the rule reason codes; {m} is the whole-yuan charge, {t} whole months.
RULE_REASON_PHRASES = {
    "charge_high": "月租费用偏高(¥{m}/月)",
    "charge_mid": "月租费用中等偏高(¥{m}/月)",
    "tenure_short": "在网时间较短({t}个月)，客户黏性不足",
    "tenure_mid": "在网时间({t}个月)，仍处于流失高风险期",
    "monthly_contract": "月付合同，转换成本低，易流失",
    "annual_contract": "年付合同即将到期，需重点关注",
    "fiber": "光纤用户对网络质量要求高",
    "no_internet": "无网络服务，增值业务少",
    "electronic_check": "电子支票支付，账单拖欠风险较高",
    "mailed_check": "邮寄支票支付，便捷性差",
    "very_likely": "流失概率极高，需立即挽留",
    "default": "综合风险因素，需进一步分析",
}
RULE_REASON_SEPARATOR = "；"
MAX_RULE_REASONS = 4

# Reason codes kept for a customer who churned.
MAX_OBSERVED_REASONS = 3

# Explanation wording.
DESCRIPTION_HIGH = "（偏高）"
DESCRIPTION_LOW = "（偏低）"
DESCRIPTION_NORMAL = "（正常）"
DESCRIPTION_SEPARATOR = "："
SUMMARY_PREFIX = "该客户流失概率为 "
SUMMARY_MIDDLE = "%，主要风险因素为："
SUMMARY_JOIN = "、"
SUMMARY_END = "。"
TOP_REASONS = 5
GLOBAL_FACTORS = 5
GLOBAL_FACTOR_SEPARATOR = " | "

# Display names of profile fields used in plan texts and requests.
FIELD_DISPLAY_NAMES = {
    "tenure": "在网时长(月)",
    "MonthlyCharges": "月消费金额",
    "TotalCharges": "累计消费金额",
    "Contract": "合同类型",
    "InternetService": "网络服务类型",
    "PaymentMethod": "支付方式",
    "OnlineSecurity": "在线安全服务",
    "TechSupport": "技术支持服务",
}
REQUEST_PROFILE_FIELDS = ["tenure", "MonthlyCharges", "Contract", "InternetService",
                          "PaymentMethod", "OnlineSecurity", "TechSupport"]

# Chat request settings and the fixed instruction sent with every plan request.
REQUEST_MAX_TOKENS = 800
REQUEST_TEMPERATURE = 0.7
REQUEST_SYSTEM_PROMPT = (
    "下面是一位电信客户的资料和流失预测。写一份客服当天就能照做的留客计划："
    "先用两句话说明客户可能离开的原因，再按先后列出不超过五个步骤，每步写明由谁做、何时做。"
    "只使用资料里有的事实。"
)

# Localised headers of exported warning lists.
EXPORT_HEADERS = {
    "rank": "排名",
    "customerID": "客户ID",
    "churn_pct": "流失概率",
    "risk_label": "风险等级",
    "strategy": "挽留策略",
    "tenure": "在网时长(月)",
    "MonthlyCharges": "月消费金额",
    "TotalCharges": "累计消费金额",
    "Contract": "合同类型",
    "InternetService": "网络服务类型",
    "PaymentMethod": "支付方式",
    "churnReason": "流失原因",
}

# Model set trained and compared by the selection job, in tie-break order.
MODEL_NAMES = ["logistic", "random_forest", "gbt", "gbt_deep", "gbt_balanced"]
SEED = 42
