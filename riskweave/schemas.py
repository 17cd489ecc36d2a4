"""Declared schemas and the column roles used by the two models.

Every table is read with one of these schemas instead of an inferred one, so
types never depend on the data that happens to be in a file.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Columns shared by labelled and scoring transactions, in stored order.
_TX_COMMON = (
    ("TX_ID", _S), ("TX_TS", _S), ("CUSTOMER_ID", _L), ("TERMINAL_ID", _L),
    ("MERCHANT_ID", _L), ("CARD_EXPIRY_DATE", _S), ("CARD_BRAND", _S),
    ("TRANSACTION_TYPE", _S), ("TRANSACTION_STATUS", _S), ("FAILURE_CODE", _S),
    ("TRANSACTION_CURRENCY", _S), ("CARD_COUNTRY_CODE", _S),
    ("IS_RECURRING_TRANSACTION", _S), ("CARDHOLDER_AUTH_METHOD", _S),
    ("TX_AMOUNT", _D), ("TRANSACTION_GOODS_AND_SERVICES_AMOUNT", _D),
    ("TRANSACTION_CASHBACK_AMOUNT", _D),
)

CARD_TRANSACTIONS = _struct(*_TX_COMMON, ("TX_FRAUD", _I), ("source_file", _S))
SCORING_TRANSACTIONS = _struct(*_TX_COMMON)
CARDHOLDERS = _struct(
    ("CUSTOMER_ID", _L), ("x_customer_id", _D), ("y_customer_id", _D),
    ("HOME_COUNTRY_CODE", _S), ("CUSTOMER_SINCE", _S),
)
MERCHANTS = _struct(
    ("MERCHANT_ID", _L), ("BUSINESS_TYPE", _S), ("MCC_CODE", _I), ("LEGAL_NAME", _S),
    ("FOUNDATION_DATE", _S), ("OUTLET_TYPE", _S), ("ANNUAL_TURNOVER_CARD", _D),
    ("ANNUAL_TURNOVER", _D), ("AVERAGE_TICKET_SALE_AMOUNT", _D),
    ("PAYMENT_PERCENTAGE_FACE_TO_FACE", _D), ("PAYMENT_PERCENTAGE_ECOM", _D),
    ("PAYMENT_PERCENTAGE_MOTO", _D), ("DEPOSIT_PERCENTAGE", _D),
)
TERMINALS = _struct(("TERMINAL_ID", _L), ("x_terminal_id", _D), ("y_terminal__id", _D))
SAVED_WEIGHTS = _struct(
    ("snapshot", _S), ("saved_at", T.TimestampType()), ("position", _I),
    ("feature", _S), ("weight", _D),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "card_transactions": CARD_TRANSACTIONS,
    "scoring_transactions": SCORING_TRANSACTIONS,
    "cardholders": CARDHOLDERS,
    "merchants": MERCHANTS,
    "terminals": TERMINALS,
    "saved_weights": SAVED_WEIGHTS,
}

#: The dimension tables, their join key, in the order the joins are applied.
DIMENSIONS = (
    ("cardholders", "CUSTOMER_ID"),
    ("merchants", "MERCHANT_ID"),
    ("terminals", "TERMINAL_ID"),
)

LABEL = "TX_FRAUD"
ID = "TX_ID"
SOURCE_FILE = "source_file"
TRAIN_FILE_PREFIX = "transactions_train"

AMOUNTS = (
    "TX_AMOUNT",
    "TRANSACTION_GOODS_AND_SERVICES_AMOUNT",
    "TRANSACTION_CASHBACK_AMOUNT",
)

#: The thirteen tree features in the order that breaks split ties.
TREE_FEATURES = (
    "TX_AMOUNT", "TRANSACTION_GOODS_AND_SERVICES_AMOUNT", "TRANSACTION_CASHBACK_AMOUNT",
    "MCC_CODE", "x_customer_id", "y_customer_id", "x_terminal_id", "y_terminal__id",
    "ANNUAL_TURNOVER_CARD", "AVERAGE_TICKET_SALE_AMOUNT",
    "PAYMENT_PERCENTAGE_FACE_TO_FACE", "PAYMENT_PERCENTAGE_ECOM", "DEPOSIT_PERCENTAGE",
)

#: The fourteen columns the perceptron job reads, in its order.
PERCEPTRON_COLUMNS = (
    "TX_FRAUD", "TX_TS", "TX_AMOUNT", "TRANSACTION_GOODS_AND_SERVICES_AMOUNT",
    "TRANSACTION_CASHBACK_AMOUNT", "CARD_EXPIRY_DATE", "CARD_BRAND", "TRANSACTION_TYPE",
    "TRANSACTION_STATUS", "FAILURE_CODE", "TRANSACTION_CURRENCY", "CARD_COUNTRY_CODE",
    "IS_RECURRING_TRANSACTION", "CARDHOLDER_AUTH_METHOD",
)

#: Categorical columns one-hot encoded for the perceptron, in encoding order.
ENCODED_COLUMNS = ("CARD_BRAND", "TRANSACTION_TYPE", "TRANSACTION_STATUS", "TRANSACTION_CURRENCY")

#: Numeric columns of the enriched scoring table, in profile order.
SCORING_NUMERIC = (
    "CUSTOMER_ID", "TERMINAL_ID", "MERCHANT_ID", "TX_AMOUNT",
    "TRANSACTION_GOODS_AND_SERVICES_AMOUNT", "TRANSACTION_CASHBACK_AMOUNT",
    "x_customer_id", "y_customer_id", "MCC_CODE", "ANNUAL_TURNOVER_CARD", "ANNUAL_TURNOVER",
    "AVERAGE_TICKET_SALE_AMOUNT", "PAYMENT_PERCENTAGE_FACE_TO_FACE", "PAYMENT_PERCENTAGE_ECOM",
    "PAYMENT_PERCENTAGE_MOTO", "DEPOSIT_PERCENTAGE", "x_terminal_id", "y_terminal__id",
)
