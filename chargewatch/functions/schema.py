"""Names, schemas and fixed labels of the recharge log and its reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 text fields of one service log record, as the collectors write them.
LOG_FIELDS = (
    "bussinessRst",
    "channelCode",
    "chargefee",
    "clientIp",
    "gateway_id",
    "interFacRst",
    "logOutTime",
    "orderId",
    "payPhoneNo",
    "phoneno",
    "provinceCode",
    "rateoperateid",
    "receiveNotifyTime",
    "requestId",
    "retMsg",
    "serverIp",
    "serverPort",
    "serviceName",
    "shouldfee",
    "srcChannel",
    "sysId",
)

# Fields the failure and volume reports need; decoding only these keeps the
# JSON parser from materialising the other sixteen strings.
REPORT_FIELDS = ("serviceName", "bussinessRst", "chargefee", "provinceCode", "requestId")

# Internal column that receives the raw text of a line that is not a JSON object.
CORRUPT_COLUMN = "_corrupt_record"

# Columns of the landed log table: one row per text line as it arrived.
LANDED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns of the raw province code list: numbered text lines.
PROVINCE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns of the serving table that the failure report upserts into.
BOARD_SCHEMA = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("failNumber", T.IntegerType()),
        T.StructField("failRate", T.StringType()),
    ]
)
BOARD_KEY = ("time", "province")

# Service name of a recharge request, compared ignoring case and untrimmed.
REQUEST_SERVICE = "sendRechargeReq"
# The only result code that means success; every other code is a failure.
SUCCESS_CODE = "0000"
# Province label for codes the province list does not resolve ("unknown").
UNKNOWN_PROVINCE = "未知"

# Reject reasons, in the order they are tested; a line gets the first that applies.
MALFORMED_JSON = "malformed_json"
MISSING_SERVICE = "missing_service"
MISSING_RESULT = "missing_result"
INVALID_FEE = "invalid_fee"
INVALID_REQUEST_ID = "invalid_request_id"
REJECT_REASONS = (MALFORMED_JSON, MISSING_SERVICE, MISSING_RESULT, INVALID_FEE, INVALID_REQUEST_ID)

# Shortest request id each time bucket can be cut from.
DAY_LEN = 8
HOUR_LEN = 10
MINUTE_LEN = 12


def wrapped_log_schema(fields=LOG_FIELDS) -> T.StructType:
    """Schema of ``{"record": [line], "end": 1}`` with the given log fields as text.

    Declaring the schema avoids an inference pass over the data and makes a
    bare JSON number arrive as text.
    """
    record = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    return T.StructType(
        [
            T.StructField("record", T.ArrayType(record)),
            T.StructField("end", T.IntegerType()),
            T.StructField(CORRUPT_COLUMN, T.StringType()),
        ]
    )
