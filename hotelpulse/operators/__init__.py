"""Reusable DataFrame operators: means, rankings, month-to-month series, scans."""
