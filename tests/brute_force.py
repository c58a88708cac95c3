"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import csv
import io
import math
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np

from repeatbuyer.functions.parsing import NULL_MARKERS
from repeatbuyer.models.churn import FEATURES
from repeatbuyer.sources.schemas import SOURCE_COLUMNS

NUMBER_RE = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def read_file(content):
    """Parse CSV bytes into (missing columns, typed records), with no records if any column is missing."""
    records = filter(
        None, csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
    )
    header = next(records, [])
    missing = [name for name in SOURCE_COLUMNS if name not in header]
    if missing:
        return missing, []
    padded = (record + [None] * len(header) for record in records)
    return [], [
        parse_record([record[header.index(n)] for n in SOURCE_COLUMNS])
        for record in padded
    ]


def parse_record(record):
    """Parse eight raw string fields into a typed staging row."""
    fields = [None if text in NULL_MARKERS else text for text in record]
    quantity, timestamp, price, customer = fields[3:7]
    quantity = int(Decimal(quantity)) if NUMBER_RE.fullmatch(quantity or "") else None
    price = float(price) if NUMBER_RE.fullmatch(price or "") else None
    fields[3:7] = (
        quantity if quantity is not None and -(2**63) <= quantity < 2**63 else None,
        _parse_strict_timestamp(timestamp),
        price if price is not None and math.isfinite(price) else None,
        customer and customer.strip(),
    )
    return tuple(fields)


def is_clean(invoice_no, quantity, unit_price, customer_id):
    if None in (invoice_no, quantity, unit_price, customer_id):
        return False
    return not invoice_no.startswith("C") and quantity > 0 and unit_price > 0


def remaining_units(lines):
    """Return the net quantity of each purchase after applying cancellations sequentially (LIFO)."""
    remaining = defaultdict(int)
    dates = defaultdict(list)
    cancellations = []
    for row in lines:
        customer, invoice, product = (
            row["customer_id"],
            row["invoice_no"],
            row["stock_code"],
        )
        timestamp = row["invoice_date"]
        quantity = row["quantity"]
        if is_clean(invoice, quantity, row["unit_price"], customer):
            remaining[customer, invoice, product] += quantity
            dates[customer, invoice, product] += [timestamp] if timestamp else []
        elif None not in (customer, invoice, product, timestamp, quantity):
            if invoice.startswith("C") and quantity < 0:
                cancellations.append((timestamp, customer, product, -quantity))
    for timestamp, customer, product, units in sorted(cancellations):
        purchase_keys = [
            key
            for key in remaining
            if (key[0], key[2]) == (customer, product) and dates[key]
        ]
        for purchased_at, key in sorted(
            ((min(dates[key]), key) for key in purchase_keys), reverse=True
        ):
            cancelled_units = (
                min(units, remaining[key]) if purchased_at <= timestamp else 0
            )
            remaining[key] -= cancelled_units
            units -= cancelled_units
    return dict(remaining)


def logistic_probabilities(train_pdf, score_pdf, c_value=1.0, features=FEATURES):
    """Fit logistic regression on ``train_pdf`` by Newton's method; return probabilities for ``score_pdf``."""
    train_features = train_pdf[list(features)].to_numpy(float)
    mean = train_features.mean(axis=0)
    scale = np.where(np.ptp(train_features, axis=0), train_features.std(axis=0), 1)

    def build_design_matrix(pdf):
        return np.c_[
            (pdf[list(features)].to_numpy(float) - mean) / scale, np.ones(len(pdf))
        ]

    def predict_proba(inputs):
        return np.exp(-np.logaddexp(0, -inputs @ weights))

    inputs = build_design_matrix(train_pdf)
    labels = train_pdf["label"].to_numpy(float)
    penalty = np.diag([1 / c_value] * len(features) + [0])
    weights = np.zeros(len(features) + 1)
    for _ in range(100):
        probabilities = predict_proba(inputs)
        gradient = inputs.T @ (probabilities - labels) + penalty @ weights
        hessian = inputs.T * probabilities * (1 - probabilities) @ inputs + penalty
        weights -= np.linalg.solve(hessian, gradient) / 2
    assert np.abs(gradient).max() < 1e-8
    return predict_proba(build_design_matrix(score_pdf))


def pairwise_auc(scores, labels):
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs; ties count as 0.5."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def _parse_strict_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp if len(text) == 19 and str(timestamp) == text else None
