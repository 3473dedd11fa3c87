"""Jobs that write: loads, report builds, publishing, the audit log and refreshes."""
