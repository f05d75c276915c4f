"""Structured Streaming versions of the jobs.

Readings can be revised months later, so no watermark could safely evict state. State is stored in
warehouse tables instead, and micro-batch writes are idempotent and order-independent. Together
with the stream's checkpoint, this makes restarts safe.

Every function returns the started query. By default it stops after processing all available data;
with a trigger ``interval``, such as ``"5 minutes"``, it keeps running.
"""
