SELECT folder, session, id, event, ts, n_fields, pid, round, action FROM typed_events
