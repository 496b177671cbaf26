"""Access log analysis: reads by object, time and requester, and traffic that the cost report excludes."""
