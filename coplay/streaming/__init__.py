"""Streaming jobs that incrementally update tables as log rows arrive.

Logs can arrive late, duplicated or out of order, and payments depend on them. These jobs therefore
use no watermarks: each produces the same result as its batch counterpart regardless of arrival time.
"""
