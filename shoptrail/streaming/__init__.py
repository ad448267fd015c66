"""Structured Streaming jobs that keep stored tables current as files arrive.

No row may be dropped as late, so no watermark could ever free state that is kept per session, view or
order. Such state therefore lives in stored tables, into which each micro-batch is merged, and not in
the executors' state store. The result depends neither on arrival order nor on batching.

A job takes the session, the source, an ``output`` folder for its checkpoint and tables, and a
:class:`~shoptrail.streaming.runner.Pace`. Called again with the same ``output``, it goes on where it stopped.
"""
