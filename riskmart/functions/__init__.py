"""Scalar expressions for numbers, dates, risk bands and request payloads."""
