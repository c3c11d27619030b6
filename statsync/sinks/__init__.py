"""Writers: objects into a store, report tables and audit rows."""
