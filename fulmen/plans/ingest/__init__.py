"""Jobs that ingest products from the remote catalogue into the local store."""
