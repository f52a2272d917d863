"""Name and value patterns for personal-data discovery and secret scanning."""

from __future__ import annotations

#: Sensitivity labels, strictest first.
LABELS = ("pii", "confidential", "internal", "public")

#: Column-name substrings of direct identifiers, by PII type (always PII). The
#: examples customer_name and device_fingerprint are listed too, since no
#: generic pattern catches them.
DIRECT_PATTERNS = {
    "email": ("email", "correo"),
    "phone": ("phone", "telefono", "mobile", "celular"),
    "national_id": ("dni", "nif", "nie", "ssn", "social_security", "passport"),
    "financial": ("iban", "account_number", "cuenta", "card_number", "tarjeta"),
    "address": ("address", "direccion", "street", "calle", "postal", "zip"),
    "name": ("first_name", "last_name", "full_name", "nombre", "apellido", "customer_name"),
    "date_of_birth": ("date_of_birth", "fecha_nacimiento", "dob", "birth"),
    "digital_id": ("ip_address", "user_agent", "device_id", "mac_address", "device_fingerprint"),
}

#: Column-name substrings of quasi-identifiers (identifying in combination).
QUASI_PATTERNS = ("gender", "sexo", "age", "edad", "nationality", "nacionalidad", "customer_id")

#: Column-name substrings of confidential business data, by type; saldo_deudor
#: is an example the generic patterns miss.
CONFIDENTIAL_PATTERNS = {
    "financial_risk": ("credit_score", "risk_rating", "scoring"),
    "financial_personal": ("salary", "income", "sueldo", "ingreso"),
    "financial_exposure": ("balance", "outstanding", "deuda", "saldo_deudor"),
    "financial_asset": ("collateral", "garantia"),
    "financial_terms": ("interest_rate",),
    "regulatory": ("provision", "impairment", "deterioro"),
}

#: Patterns that describe an individual only at row level, never in aggregate tables.
ROW_LEVEL_ONLY = ("interest_rate", "customer_id")

#: Value regexes for scanning text (valid in Java and RE2); the national id is the Spanish format.
VALUE_PATTERNS = {
    "email": r"[^@\s]+@[^@\s]+\.[^@\s]+",
    "phone": r"\b[0-9][0-9 -]{7,}[0-9]\b",
    "national_id": r"\b[0-9XYZ][0-9]{7}[A-Z]\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\b",
}

#: ISO dates look like phone numbers to the phone regex; they are removed before matching it.
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

#: A service token: the prefix and 20 or more ASCII letters or digits.
SERVICE_TOKEN = r"dbtc_[A-Za-z0-9]{20,}"

#: Placeholder secrets left in text.
PLACEHOLDER_SECRETS = ("MY_PASSWORD", "MY_SECRET")
