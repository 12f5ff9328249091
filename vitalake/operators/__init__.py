"""DataFrame -> DataFrame operators for readings, requests, erasure, reports and audits."""
