"""Scans, sinks, landed API payloads and shared storage folders."""
