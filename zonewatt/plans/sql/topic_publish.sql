SELECT zone AS key, body AS value FROM calls WHERE publishable
