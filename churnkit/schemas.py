"""Fixed schemas of the raw and staged tables.

Raw tables are read with these schemas (never inferred), every field
nullable, so a landed file with a missing or extra column fails loudly
instead of silently changing types.
"""

from pyspark.sql import types as T

RAW_CUSTOMERS = "raw_clientes"
RAW_LABELS = "raw_churn_target"
RAW_USAGE = "raw_uso_produto"
RAW_TICKETS = "raw_chamados_suporte"
SCORE_REQUESTS = "score_requests"
RAW_CHURN_DATES = "raw_churn_datas"


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, D, DB, TS = T.StringType(), T.LongType(), T.DateType(), T.DoubleType(), T.TimestampType()

RAW_SCHEMAS = {
    RAW_CUSTOMERS: _schema(
        ("id_cliente", S), ("nome_empresa", S), ("plano", S), ("mrr_raw", S), ("data_contrato", D)),
    RAW_LABELS: _schema(("id_cliente", S), ("churn_status", L)),
    RAW_CHURN_DATES: _schema(("id_cliente", S), ("data_referencia", D)),
    RAW_USAGE: _schema(
        ("id_log", S), ("id_cliente", S), ("data_log", D), ("feature_usada", S),
        ("minutos_na_feature", L), ("carregado_em", TS)),
    RAW_TICKETS: _schema(
        ("id_chamado", S), ("id_cliente", S), ("data_abertura", D), ("tipo_chamado", S),
        ("prioridade", S), ("carregado_em", TS)),
    SCORE_REQUESTS: _schema(
        ("request_id", L), ("solicitado_em", TS), ("id_cliente", S), ("mrr", DB),
        ("customer_tenure_days", L), ("total_tickets", L), ("total_critical_tickets", L),
        ("tickets_last_30d", L), ("total_logins", L), ("total_minutes", L),
        ("avg_session_minutes", DB), ("distinct_features_used", L), ("days_since_last_login", L)),
}

# Raw column -> staged column, per raw table.
STAGED_NAMES = {
    RAW_CUSTOMERS: {"id_cliente": "customer_id", "nome_empresa": "company_name",
                    "data_contrato": "contract_date"},
    RAW_TICKETS: {"id_chamado": "ticket_id", "id_cliente": "customer_id",
                  "data_abertura": "opened_at"},
    RAW_USAGE: {"id_log": "usage_log_id", "id_cliente": "customer_id", "data_log": "log_date",
                "feature_usada": "feature_used", "minutos_na_feature": "minutes_on_feature"},
    RAW_LABELS: {"id_cliente": "customer_id", "churn_status": "churn_status"},
}

STAGED_USAGE_COLUMNS = ["usage_log_id", "customer_id", "log_date", "feature_used",
                        "minutes_on_feature"]
STAGED_TICKET_COLUMNS = ["ticket_id", "customer_id", "opened_at", "ticket_type", "priority"]
STAGED_CUSTOMER_COLUMNS = ["customer_id", "company_name", "plan", "mrr", "contract_date"]

KPI_COLUMNS = [
    "customer_id", "company_name", "plan", "mrr", "contract_date", "customer_tenure_days",
    "total_tickets", "total_critical_tickets", "tickets_last_30d", "critical_ticket_ratio",
    "total_logins", "total_minutes", "avg_session_minutes", "distinct_features_used",
    "used_financial_features_flag", "days_since_last_login", "days_since_last_ticket",
    "days_since_last_interaction", "tickets_per_login", "churn_status",
]
