SELECT manager, min(nullif(manager_email, '')) AS address
FROM contacts
GROUP BY manager
