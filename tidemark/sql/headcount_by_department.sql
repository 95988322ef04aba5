-- Headcount and salary figures of current employees per country and department.
WITH lines AS (
    SELECT DISTINCT EmployeeID, FirstName, Country, Department, Salary, HireDate, Operation, ProcessDate,
           file_path, arrived_at, line_no
    FROM employee_feed
), clean AS (
    SELECT EmployeeID, FirstName, upper(Country) AS Country, Department, Salary, HireDate, Operation, ProcessDate,
           file_path, arrived_at, line_no
    FROM lines WHERE EmployeeID IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY ProcessDate DESC,
           coalesce(Operation = 'delete', false) DESC, arrived_at DESC, file_path DESC, line_no DESC) AS rn
    FROM clean
), cur AS (
    SELECT * FROM ranked WHERE rn = 1 AND NOT coalesce(Operation = 'delete', false)
)
SELECT Country, Department, count(*) AS headcount, sum(Salary) AS total_salary,
       avg(Salary) AS avg_salary, max(Salary) AS max_salary
FROM cur GROUP BY ALL
