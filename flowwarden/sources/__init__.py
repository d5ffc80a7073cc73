"""Readers for flow captures, security logs and the alert store."""
