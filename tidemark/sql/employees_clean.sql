-- Employee change lines with an id, country upper-cased.
WITH lines AS (
    SELECT DISTINCT EmployeeID, FirstName, Country, Department, Salary, HireDate, Operation, ProcessDate,
           file_path, arrived_at, line_no
    FROM employee_feed
), clean AS (
    SELECT EmployeeID, FirstName, upper(Country) AS Country, Department, Salary, HireDate, Operation, ProcessDate,
           file_path, arrived_at, line_no
    FROM lines WHERE EmployeeID IS NOT NULL
)
SELECT EmployeeID, FirstName, Country, Department, Salary, HireDate, Operation, ProcessDate FROM clean
