"""Readers that parse vendor responses, CSV deliveries and seed files into typed bars."""
