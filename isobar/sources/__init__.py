"""Sources: the location list, request planning, the HTTP fetch and landed responses."""
