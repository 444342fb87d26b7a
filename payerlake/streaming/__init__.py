"""Streaming versions of the warehouse jobs.

Claims can be corrected years after service, so no job sets a watermark or drops late rows. Each job produces the
same final tables regardless of arrival order, micro-batch boundaries or restarts.
"""
