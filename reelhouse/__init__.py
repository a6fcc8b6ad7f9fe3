"""reelhouse: Spark jobs for a home media server's data.

Playback webhooks become explained keep-or-stream decisions; conversion logs
become reliability reports; storage listings become backup, retention and
clean-up plans; photo exports become a searchable, de-duplicated catalog; and
resolver and health logs are labelled by their rules. Every operator takes and
returns DataFrames, so Catalyst plans each job end to end.
"""

__version__ = "0.1.0"
