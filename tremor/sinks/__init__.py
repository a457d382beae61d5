"""Writers: topics, stored tables, archives and the HTTP forwarder."""
