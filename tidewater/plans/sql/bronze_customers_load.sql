-- Bronze customer dumps as delivered.
SELECT Id, FirstName, LastName, Email, RegistrationDate, State, dump_date FROM customer_dumps
