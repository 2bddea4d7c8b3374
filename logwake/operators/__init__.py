"""Reports implemented as DataFrame transformations.

Most take the request table built by ``ingest.prepare_requests``. Duplicate log lines count as
separate requests, and hosts and paths are not normalized unless a report says otherwise.
"""
